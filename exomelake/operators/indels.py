"""Left-alignment of indels against the reference genome.

An insertion or deletion inside a repeat can be written at several
positions; callers and frequency sources disagree on which. The leftmost
position is the usual common form. For a trimmed indel with padding base at
``pos`` and inserted or deleted bases ``X`` (length L), one step to the left
is valid while the padding base equals the last base of the current ``X``,
which after j steps is ``X[(L - 1 - j) mod L]``; the shift count is the
first position where that fails. Each round compares against a window of
genome tiles to the left; indels whose shift reaches the window edge go
through another round with a wider window, so long repeats are still
aligned exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GENOME_TILE = 1000
FIRST_WINDOW_TILES = 1
WINDOW_GROWTH = 8


def _shift_round(indels: DataFrame, tiles: DataFrame, key: list[str], tile_size: int, n_tiles: int) -> DataFrame:
    """Shift count and new padding base of each indel within ``n_tiles`` tiles left of its own.

    ``shift`` is null when every compared base matched up to the window edge
    and further tiles may exist to the left. The context is the unbroken run
    of listed tiles ending at the indel's own tile; without its own tile an
    indel is not moved.
    """
    own = F.floor((F.col("pos") - 1) / tile_size) * tile_size
    need = indels.withColumn("own_tile", own).withColumn(
        "t_start", F.explode(F.sequence(F.col("own_tile") - n_tiles * tile_size, F.col("own_tile"), F.lit(tile_size)))
    )
    joined = need.join(tiles, ["chrom", "t_start"])
    ctx = joined.groupBy(*key, "chrom", "pos", "x", "own_tile").agg(
        F.array_sort(F.collect_list(F.struct("t_start", "bases"))).alias("parts")
    )
    present = F.transform("parts", lambda p: p["t_start"])
    run = F.filter(
        present,
        lambda t: t + F.size(F.filter(present, lambda u: u > t)) * tile_size == F.col("own_tile"),
    )
    ctx = ctx.withColumn("ctx_start", F.array_min(run)).withColumn(
        "context",
        F.upper(F.array_join(F.transform(F.filter("parts", lambda p: p["t_start"] >= F.col("ctx_start")),
                                         lambda p: p["bases"]), "")),
    )
    # The 1-based index in ``context`` of genome position q (1-based) is q - ctx_start.
    avail = F.col("pos") - F.col("ctx_start") - 1
    length = F.length("x")

    def mismatch(j):
        genome_base = F.substring(F.col("context"), (F.col("pos") - j - F.col("ctx_start")).cast("int"), 1)
        x_base = F.substring(F.col("x"), (F.pmod(length - 1 - j, length) + 1).cast("int"), 1)
        return genome_base != x_base

    steps = F.transform(F.sequence(F.lit(0), F.greatest(avail - 1, F.lit(0))), mismatch)
    first_bad = F.when(avail > 0, F.array_position(steps, True)).otherwise(F.lit(1))
    at_edge = (first_bad == 0) & (F.col("ctx_start") > 0) & (
        F.col("ctx_start") == F.col("own_tile") - n_tiles * tile_size
    )
    shift = (
        F.when(F.col("ctx_start").isNull(), F.lit(0))
        .when(at_edge, F.lit(None))
        .when(first_bad == 0, avail)
        .otherwise(first_bad - 1)
        .cast("bigint")
    )
    pad = F.substring(F.col("context"), (F.col("pos") - F.col("shift") - F.col("ctx_start")).cast("int"), 1)
    return ctx.withColumn("shift", shift).select(*key, "shift", F.when(F.col("shift") > 0, pad).alias("pad"))


def left_align(
    alleles: DataFrame,
    genome_tiles: DataFrame,
    key: tuple[str, ...] = ("source", "line_no", "allele_index"),
    tile_size: int = GENOME_TILE,
) -> DataFrame:
    """Alleles with indels moved to their leftmost equivalent position.

    ``alleles`` needs ``key`` (unique per row), chrom, pos, ref and alt,
    trimmed to minimal form (a pure indel then shares only its first base).
    Pure indels get new ``pos``, ``ref`` and ``alt``; ``shift`` says how many
    bases they moved (0 for every other row, which keeps its alleles). All
    rows are returned.
    """
    key = list(key)
    cols = alleles.columns
    tiles = genome_tiles.select("chrom", F.col("start").alias("t_start"), "bases").dropDuplicates(["chrom", "t_start"])
    lr, la = F.length("ref"), F.length("alt")
    pure = (
        (F.least(lr, la) == 1) & (lr != la) & (F.substring("ref", 1, 1) == F.substring("alt", 1, 1))
        & F.col("pos").isNotNull()
    )
    x = F.expr("substring(if(length(ref) > 1, ref, alt), 2)")
    pending = alleles.filter(F.coalesce(pure, F.lit(False))).select(*key, "chrom", "pos", F.upper(x).alias("x"))
    results = None
    n_tiles = FIRST_WINDOW_TILES
    while True:
        r = _shift_round(pending, tiles, key, tile_size, n_tiles).checkpoint(eager=True)
        done = r.filter(F.col("shift").isNotNull())
        results = done if results is None else results.unionByName(done)
        left = r.filter(F.col("shift").isNull()).select(*key)
        if left.isEmpty():
            break
        pending = pending.join(left, key, "left_semi")
        n_tiles *= WINDOW_GROWTH
    out = alleles.join(results, key, "left")
    k = F.coalesce(F.col("shift"), F.lit(0))
    length = F.length(x)
    rotated = F.substring(F.concat(x, x), (length - F.pmod(k, length) + 1).cast("int"), length)
    moved = k > 0
    new_ref = F.when(moved, F.when(lr > 1, F.concat("pad", rotated)).otherwise(F.col("pad"))).otherwise(F.col("ref"))
    new_alt = F.when(moved, F.when(la > 1, F.concat("pad", rotated)).otherwise(F.col("pad"))).otherwise(F.col("alt"))
    return out.select(
        *[c for c in cols if c not in ("pos", "ref", "alt")],
        (F.col("pos") - k).alias("pos"),
        new_ref.alias("ref"),
        new_alt.alias("alt"),
        k.alias("shift"),
    )
