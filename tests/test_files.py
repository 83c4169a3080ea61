"""Raw-file readers: round trips through real files in a fresh folder.

Sample IDs, paths, reads, digests and records here are made up for the tests.
"""

from __future__ import annotations

import bz2
import gzip
import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from exomelake.sources import files


def test_read_text_lines_plain_gzip_bzip2(spark):
    d = tempfile.mkdtemp(prefix="exomelake-files-")
    lines = ["@r1 x", "ACGT", "+", "@@@@", "@r2", "AC", "+", "II"]
    plain = os.path.join(d, "a.fastq")
    with open(plain, "w") as f:
        f.write("\n".join(lines) + "\n")
    gz = os.path.join(d, "b.fastq.gz")
    with gzip.open(gz, "wt") as f:
        f.write("\n".join(lines) + "\n")
    bz = os.path.join(d, "c.fq.bz2")
    with bz2.open(bz, "wt") as f:
        f.write("\n".join(lines))
    out = files.read_text_lines(spark, [plain, gz, bz]).collect()
    for p in (plain, gz, bz):
        got = [r["line"] for r in sorted((r for r in out if r["source"] == p), key=lambda r: r["line_no"])]
        assert got == lines


def test_line_numbers_hold_wherever_a_file_is_cut(spark):
    d = tempfile.mkdtemp(prefix="exomelake-files-")
    texts = {"a": "one\n\ntwo\r\n  three\u2028x é\n", "b": "\n\n\n", "c": "no end", "d": "", "e": "x" * 40 + "\n" + "y"}
    for name, text in texts.items():
        with open(f"{d}/{name}", "wb") as f:
            f.write(text.encode())
    expected = sorted((f"{d}/{name}", n, line) for name, text in texts.items() for n, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1))
    for split in (1, 3, 7, 1 << 20):
        assert sorted(map(tuple, files.read_text_lines(spark, [f"{d}/{n}" for n in texts], split_bytes=split).collect())) == expected


def test_small_files_share_tasks(spark, tmp_path):
    for i in range(60):
        (tmp_path / f"{i}.vcf").write_text(f"{i}\n\nend")
    lines = files.read_text_lines(spark, [f"{tmp_path}/{i}.vcf" for i in range(60)])
    assert lines.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert sorted((r.line_no, r.line) for r in lines.collect()) == sorted((n, x) for i in range(60) for n, x in ((1, str(i)), (2, ""), (3, "end")))


def test_scan_store_lists_whole_trees_under_several_roots(spark):
    one, two = (tempfile.mkdtemp(prefix="exomelake-scan-") for _ in range(2))
    os.makedirs(f"{one}/2016/007/BO1600701/wes/reads")
    os.makedirs(f"{two}/empty")
    os.symlink(one, f"{two}/back")
    reads, nothing = f"{one}/2016/007/BO1600701/wes/reads/x_R1_001.fq", f"{two}/a b.txt"
    for path, text in ((reads, "@r\nA\n+\nI\n"), (nothing, "")):
        with open(path, "w") as f:
            f.write(text)
    rows = files.scan_store(spark, "primary", [one, f"{two}/"]).collect()
    folders = [f"{one}/2016", f"{one}/2016/007", f"{one}/2016/007/BO1600701", f"{one}/2016/007/BO1600701/wes", f"{one}/2016/007/BO1600701/wes/reads", f"{two}/empty"]
    found = {r.path: (r.store, r.name, r.is_dir, r.size) for r in rows if r.name != "back"}
    expected = {p: ("primary", p.rsplit("/", 1)[1], True, None) for p in folders}
    expected |= {reads: ("primary", "x_R1_001.fq", False, 9), nothing: ("primary", "a b.txt", False, 0)}
    # The link is listed, but what it leads to isn't.
    assert found == expected and len(rows) == len(expected) + 1
    assert all(abs(r.modified.timestamp() - os.lstat(r.path).st_mtime) < 2 for r in rows if r.name != "back")


def test_sample_list_year_filter(spark):
    d = tempfile.mkdtemp(prefix="exomelake-list-")
    p = os.path.join(d, "samples.txt")
    with open(p, "w") as f:
        f.write("BO1600701  \nBO1700101\nBO1600702\n")
    got = sorted(r["sample_id"] for r in files.read_sample_list(spark, p, 2016).collect())
    assert got == ["BO1600701", "BO1600702"]


def test_digest_files_matches_hashlib(spark):
    import hashlib

    d = tempfile.mkdtemp(prefix="exomelake-md5-")
    paths = []
    for i, body in enumerate([b"abc", b"", os.urandom(3 * 1024 * 1024 + 7)]):
        p = os.path.join(d, f"f{i}.bin")
        with open(p, "wb") as f:
            f.write(body)
        paths.append((p, hashlib.md5(body).hexdigest(), len(body)))
    df = spark.createDataFrame([(p,) for p, _, _ in paths], "path string")
    got = sorted((r["path"], r["md5"], r["size"]) for r in files.digest_files(spark, df).collect())
    assert got == sorted(paths)
    assert ("900150983cd24fb0d6963f7d28e17f72" in {m for _, m, _ in got})


def test_write_text_files_keeps_order_across_parts(spark, tmp_path):
    from exomelake.sources.writers import write_text_files

    # One large key spread over many range partitions, two small ones.
    rows_ = [("S1", i, f"line {i:05d}") for i in range(4000)]
    rows_ += [("S2", i, f"other {i}") for i in (3, 1, 2)] + [("S3", 7, "single")]
    df = spark.createDataFrame(rows_, "sample_id string, n bigint, line string")
    # As many tasks as the session has shuffle partitions, then many more, plain and gzip.
    sizings = ({"lines_per_partition": 1_000_000}, {"lines_per_partition": 100})
    for compression, sizing in [(c, z) for c in (None, "gzip") for z in sizings]:
        out = tmp_path / f"{compression or 'plain'}_{sizing['lines_per_partition']}"
        targets = F.concat(F.lit(f"{out}/final/"), F.col("sample_id"), F.lit(".txt"))
        written = write_text_files(
            df.withColumn("target", targets), f"{out}/staging", "sample_id", ["n"], "target",
            compression=compression, **sizing,
        )
        found = sorted(tuple(r) for r in written.collect())
        assert [f[0] for f in found] == [f"{out}/final/{s}.txt" for s in ("S1", "S2", "S3")]
        for path, size, md5 in found:
            data = open(path, "rb").read()
            assert (size, md5) == (len(data), hashlib.md5(data).hexdigest())
        opener = gzip.open if compression else open
        with opener(f"{out}/final/S1.txt", "rt") as fh:
            assert fh.read().splitlines() == [f"line {i:05d}" for i in range(4000)]
        with opener(f"{out}/final/S2.txt", "rt") as fh:
            assert fh.read().splitlines() == ["other 1", "other 2", "other 3"]
        with opener(f"{out}/final/S3.txt", "rt") as fh:
            assert fh.read().splitlines() == ["single"]
