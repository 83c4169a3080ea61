"""Indel left-alignment against a brute-force search over equivalent positions.

The genome, positions and alleles here are made up for the tests.
"""

from __future__ import annotations

import random

from exomelake.operators.indels import left_align

SCHEMA = "source string, line_no bigint, allele_index int, chrom string, pos bigint, ref string, alt string"


def _apply(genome, pos, ref, alt):
    """The haplotype with REF at 1-based ``pos`` replaced by ALT."""
    return genome[: pos - 1] + alt + genome[pos - 1 + len(ref):]


def _brute(genome, pos, ref, alt):
    """Leftmost (pos, ref, alt) with one padding base that yields the same haplotype."""
    target = _apply(genome, pos, ref, alt)
    best = (pos, ref, alt)
    size = abs(len(ref) - len(alt))
    for p in range(pos - 1, 0, -1):
        if len(ref) > len(alt):
            r, a = genome[p - 1 : p + size], genome[p - 1]
        else:
            a = target[p - 1 : p + size]
            r = genome[p - 1]
            if a[0] != r:
                continue
        if _apply(genome, p, r, a) == target:
            best = (p, r, a)
    return best


def _genome(rng):
    parts = []
    for _ in range(12):
        parts.append("".join(rng.choice("ACGT") for _ in range(rng.randrange(5, 30))))
        unit = "".join(rng.choice("ACGT") for _ in range(rng.randrange(1, 4)))
        parts.append(unit * rng.randrange(3, 25))
    return "".join(parts)


def test_left_align_matches_brute_force(spark):
    rng = random.Random(5)
    genome = _genome(rng)
    tile = 10
    tiles = [("1", s, genome[s : s + tile]) for s in range(0, len(genome), tile)]
    rows, want = [], {}
    for i in range(150):
        p = rng.randrange(2, len(genome) - 12)
        kind = rng.random()
        size = rng.randrange(1, 4)
        if kind < 0.4:
            ref, alt = genome[p - 1 : p + size], genome[p - 1]
        elif kind < 0.8:
            ref = genome[p - 1]
            ins = genome[p : p + size] if rng.random() < 0.7 else "".join(rng.choice("ACGT") for _ in range(size))
            alt = ref + ins
        elif kind < 0.9:
            ref, alt = genome[p - 1], "ACGT"[("ACGT".index(genome[p - 1]) + 1) % 4]
        else:
            ref, alt = genome[p - 1 : p + 2], "T" + genome[p : p + 3] + "G"
        rows.append(("f", i, 1, "1", p, ref, alt))
        if len(ref) != len(alt) and min(len(ref), len(alt)) == 1 and ref[0] == alt[0]:
            want[i] = _brute(genome, p, ref, alt)
        else:
            want[i] = (p, ref, alt)
    # An indel past the listed genome keeps its alleles.
    rows.append(("f", 999, 1, "1", len(genome) + 50, "AC", "A"))
    want[999] = (len(genome) + 50, "AC", "A")
    alleles = spark.createDataFrame(rows, SCHEMA)
    genome_tiles = spark.createDataFrame(tiles, "chrom string, start bigint, bases string")
    out = left_align(alleles, genome_tiles, tile_size=tile)
    got = {r["line_no"]: (r["pos"], r["ref"], r["alt"]) for r in out.collect()}
    assert got == want
    assert out.count() == len(rows)
    assert any(want[i][0] < rows[i][4] - 2 * tile for i in range(150))
