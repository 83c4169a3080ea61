"""BAM decoding: a round trip through a BAM file the test writes.

Reads, names and qualities here are made up for the test.
"""

from __future__ import annotations

import gzip
import os
import random
import struct
import tempfile
import zlib

import pytest

from exomelake.sources import bam

RECORDS = [
    # qname, flag, ref index, pos (1-based), mapq, cigar, next ref, next pos, tlen, seq, qual, read group
    ("r1", 99, 0, 100, 60, [(5, "S"), (20, "M"), (2, "D"), (10, "M")], 0, 300, 230, "ACGTN" * 7, "I" * 35, "rgA"),
    ("r1", 147, 0, 300, 60, [(35, "M")], 0, 100, -230, "T" * 35, "5" * 35, "rgA"),
    ("r2", 4, -1, 0, 0, [], -1, 0, 0, "ACG", None, None),
    ("r3", 65, 1, 7, 20, [(3, "M"), (1, "I"), (3, "M")], 0, 50, 0, "GATTACA", "ABCDEFG", "rgB"),
]
REFS = [("chr1", 100000), ("chrM", 16569)]


def _encode(rec):
    qname, flag, ref, pos, mapq, cigar, nref, npos, tlen, seq, qual, rg = rec
    name = qname.encode() + b"\0"
    ops = b"".join(struct.pack("<I", n << 4 | bam.CIGAR_OPS.index(op)) for n, op in cigar)
    codes = [bam.SEQ_CODES.index(b) for b in seq] + ([0] if len(seq) % 2 else [])
    packed = bytes(codes[i] << 4 | codes[i + 1] for i in range(0, len(codes), 2))
    quals = bytes(ord(c) - 33 for c in qual) if qual else b"\xff" * len(seq)
    aux = b"NMC\x01" + (b"RGZ" + rg.encode() + b"\0" if rg else b"")
    body = struct.pack(
        "<iiBBHHHiiii", ref, pos - 1, len(name), mapq, 0, len(cigar), flag, len(seq), nref, npos - 1, tlen
    ) + name + ops + packed + quals + aux
    return struct.pack("<i", len(body)) + body


def _write_bam(path):
    text = b"@HD\tVN:1.6\n"
    header = b"BAM\1" + struct.pack("<i", len(text)) + text + struct.pack("<i", len(REFS))
    for name, length in REFS:
        header += struct.pack("<i", len(name) + 1) + name.encode() + b"\0" + struct.pack("<i", length)
    data = header + b"".join(_encode(r) for r in RECORDS)
    with open(path, "wb") as f:
        for i in range(0, len(data), 50):
            f.write(gzip.compress(data[i : i + 50]))
        f.write(gzip.compress(b""))


def test_bam_round_trip(spark):
    d = tempfile.mkdtemp(prefix="exomelake-bam-")
    folder = os.path.join(d, "2016", "007", "BO1600701", "wes", "alignments", "by_seq_center")
    os.makedirs(folder)
    path = os.path.join(folder, "BO1600701.bam")
    _write_bam(path)
    rows = sorted(bam.read_bam(spark, [path]).collect(), key=lambda r: (r["qname"], r["flag"]))
    assert len(rows) == 4
    r1a, r1b, r2, r3 = rows
    assert (r1a["rname"], r1a["pos"], r1a["cigar"], r1a["rnext"], r1a["pnext"], r1a["tlen"]) == ("chr1", 100, "5S20M2D10M", "=", 300, 230)
    assert r1a["seq"] == "ACGTN" * 7 and r1a["qual"] == "I" * 35 and r1a["read_group"] == "rgA"
    assert r1b["flag"] == 147 and r1b["qual"] == "5" * 35
    assert (r2["rname"], r2["pos"], r2["cigar"], r2["qual"], r2["read_group"], r2["rnext"]) == (None, None, None, None, None, None)
    assert (r3["rname"], r3["rnext"], r3["seq"], r3["qual"], r3["mapq"]) == ("chrM", "chr1", "GATTACA", "ABCDEFG", 20)
    assert {r["sample_id"] for r in rows} == {"BO1600701"} and all(r["source"] == path for r in rows)


def _write_blocks(path, data, rng):
    """A BGZF file whose blocks end anywhere, also within records."""
    with open(path, "wb") as f:
        while True:
            size = min(len(data), rng.randint(1, 3000))
            pack = zlib.compressobj(6, zlib.DEFLATED, -15)
            body = pack.compress(data[:size]) + pack.flush()
            head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff\x06\0BC\x02\0" + struct.pack("<H", len(body) + 25)
            f.write(head + body + struct.pack("<II", zlib.crc32(data[:size]), size))
            if not data:  # the empty last block
                return
            data = data[size:]


@pytest.mark.parametrize("seed", [1, 2])
def test_tasks_share_a_file_without_losing_records(spark, seed):
    rng = random.Random(seed)
    made = [
        (f"r{i}", rng.choice([99, 147, 4]), rng.choice([0, 1]), rng.randint(1, 9999), rng.randint(0, 60), [(n, "M")], 0, rng.randint(1, 9999), 0, "".join(rng.choices("ACGT", k=n)), "".join(chr(33 + rng.randint(0, 40)) for _ in range(n)), "rg")
        for i in range(1500) for n in [rng.choice([0, 5, 80, 4000 if i % 300 == 0 else 100])]
    ]
    header = b"BAM\1" + struct.pack("<i", 0) + struct.pack("<i", len(REFS)) + b"".join(struct.pack("<i", len(n) + 1) + n.encode() + b"\0" + struct.pack("<i", size) for n, size in REFS)
    path = os.path.join(tempfile.mkdtemp(prefix="exomelake-bam-"), "BO1600701.x.bam")
    _write_blocks(path, header + b"".join(_encode(r) for r in made), rng)
    whole = sorted(map(tuple, bam.read_bam(spark, [path]).collect()), key=repr)
    assert [r[2] for r in sorted(whole, key=lambda r: int(r[2][1:]))] == [r[0] for r in made]
    for split in (997, 20_000):
        assert sorted(map(tuple, bam.read_bam(spark, [path], split).collect()), key=repr) == whole


def test_a_wrong_guess_is_put_right(spark):
    rng = random.Random(3)
    path = os.path.join(tempfile.mkdtemp(prefix="exomelake-bam-"), "BO1600701.x.bam")
    header = b"BAM\1" + struct.pack("<i", 0) + struct.pack("<i", 1) + struct.pack("<i", 2) + b"1\0" + struct.pack("<i", 9)
    # A record whose qualities hold the bytes of other records.
    inner = b"".join(_encode((f"x{i}", 0, 0, 5, 9, [(4, "M")], -1, 0, 0, "ACGT", "IIII", None)) for i in range(40))
    hidden = "".join(chr(b % 94 + 33) for b in inner)
    body = _encode(("outer", 0, 0, 5, 9, [(len(inner), "M")], -1, 0, 0, "A" * len(inner), hidden, None))
    at = body.index(bytes(ord(c) - 33 for c in hidden))
    body = body[:at] + inner + body[at + len(inner) :]
    _write_blocks(path, header + body * 3 + _encode(("last", 0, 0, 5, 9, [(1, "M")], -1, 0, 0, "A", "I", None)), rng)
    for split in (300, 1 << 20):
        assert sorted(r.qname for r in bam.read_bam(spark, [path], split).select("qname").collect()) == ["last", "outer", "outer", "outer"]


def test_small_bam_files_share_tasks(spark, tmp_path):
    header = b"BAM\1" + struct.pack("<i", 0) + struct.pack("<i", 1) + struct.pack("<i", 2) + b"1\0" + struct.pack("<i", 9)
    record = _encode(("r", 0, 0, 5, 9, [(3, "M")], -1, 0, 0, "GNT", "!5~", None))
    for i in range(40):
        _write_blocks(tmp_path / f"S{i}.bam", header + record, random.Random(i))
    found = bam.read_bam(spark, [f"{tmp_path}/S{i}.bam" for i in range(40)])
    assert found.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert sorted((r.sample_id, r.seq, r.qual) for r in found.collect()) == sorted((f"S{i}", "GNT", "!5~") for i in range(40))
