"""Catalog rules on small made-up store listings.

Sample IDs, paths, reads, digests and records here are made up for the tests.
"""

from __future__ import annotations

import hashlib

from exomelake.operators import catalog as cat
from exomelake.operators import reads as rd
from exomelake.plans.catalog import merge_catalog, publish_realignment
from tests.helpers import rows

ENTRY_SCHEMA = (
    "store string, path string, name string, is_dir boolean, size bigint, modified timestamp,"
    " listed timestamp, content_md5 string, body string"
)


def _entries(spark, items):
    data = []
    for it in items:
        store, path, is_dir = it[0], it[1], it[2]
        size = it[3] if len(it) > 3 else (None if is_dir else 10)
        md5 = it[4] if len(it) > 4 else None
        body = it[5] if len(it) > 5 else None
        data.append((store, path, path.rsplit("/", 1)[1], is_dir, size, None, None, md5, body))
    return spark.createDataFrame(data, ENTRY_SCHEMA)


def test_locate_missing_found_ambiguous(spark):
    e = _entries(spark, [
        ("primary", "/data/wes_a/2016/007/BO1600701", True),
        ("primary", "/data/wes_a/2016/007/BO1600702", True),
        ("primary", "/data/wes_b/2016/007/BO1600702", True),
        ("primary", "/data/wes_b/2016/007/BO1600702", True),  # a repeated listing row
    ])
    samples = spark.createDataFrame([("BO1600700",), ("BO1600701",), ("BO1600702",)], "sample_id string")
    got = rows(cat.locate(samples, e), "sample_id", "status", "root", "root_count")
    assert got == [
        ("BO1600700", "missing", None, 0),
        ("BO1600701", "found", "/data/wes_a", 1),
        ("BO1600702", "ambiguous", None, 2),
    ]


def test_pending_annotation_law(spark):
    base = "/data/wes_a/2016/007/BO16007{n}/wes/calls/called_by_pipeline/BO16007{n}"
    e = _entries(spark, [
        ("primary", base.format(n="01") + ".extract_consensus.vcf", False),
        ("primary", base.format(n="02") + ".extract_consensus.vcf", False),
        ("primary", base.format(n="02") + ".extract_consensus.annotated.vcf", False, 0),
        ("primary", base.format(n="03") + ".extract_consensus.vcf", False),
        ("primary", base.format(n="03") + ".extract_consensus.annotated.vcf", False, 500),
    ])
    assert rows(cat.pending_annotation(e), "sample_id") == [("BO1600701",), ("BO1600702",)]


def test_verify_checksums_law(spark):
    folder = "/data/wes_a/2016/007/BO1600701/wes/reads"
    good = "900150983cd24fb0d6963f7d28e17f72"  # md5 of 'abc'
    e = _entries(spark, [
        ("primary", f"{folder}/a_R1_001.fq", False, 3, good),
        ("primary", f"{folder}/md5sums/a_R1_001.fq.md5", False, 40, None, good.upper() + "  a_R1_001.fq\r\n"),
        ("primary", f"{folder}/b_R1_001.fq", False, 3, good),
        ("primary", f"{folder}/md5sums/b_R1_001.fq.md5", False, 40, None, "0" * 32),
        ("primary", f"{folder}/c_R1_001.fq", False, 3, good),
        ("primary", f"{folder}/d_R1_001.fq", False, 3, None),
        ("primary", f"{folder}/md5sums/d_R1_001.fq.md5", False, 40, None, good),
    ])
    got = dict(rows(cat.verify_checksums(e), "path", "status"))
    assert got[f"{folder}/a_R1_001.fq"] == "ok"
    assert got[f"{folder}/b_R1_001.fq"] == "mismatch"
    assert got[f"{folder}/c_R1_001.fq"] == "missing_checksum"
    assert got[f"{folder}/d_R1_001.fq"] == "no_digest"


def test_pending_reports_law(spark):
    folder = "/data/wes_a/2016/007/BO1600701/wes/alignments/by_pipeline"
    e = _entries(spark, [
        ("primary", f"{folder}/BO1600701.0_bwamem.sort.rmdup.readfiltered.realn.bam", False),
        ("primary", f"{folder}/stats/cov_ccds_BO1600701_detail.txt", False, 100),
        ("primary", f"{folder}/stats/cov_hgmd_BO1600701_detail.txt", False, 0),
    ])
    got = sorted(r["report"] for r in cat.pending_reports(e).collect())
    assert got == ["agilent", "agilent_v4", "agilent_v5", "ensembl", "ensembl_bedcov", "hgmd"]


def _choose(spark, items, samples):
    e = _entries(spark, items)
    arts = cat.select_artifacts(cat.classify_files(cat.file_entries(e)))
    s = spark.createDataFrame([(x,) for x in samples], "sample_id string")
    return rows(rd.choose_sources(s, arts), "sample_id", "source_kind", "path")


def test_choose_read_source_laws(spark):
    p = "/data/wes_a/2016/007/BO1600701/wes"
    got = _choose(spark, [
        ("primary", f"{p}/reads/x_R1_001.fastq.gz", False),
        ("primary", f"{p}/reads/x_R2_001.fastq.gz", False),
        ("primary", f"{p}/reads/y_R1_001.fq", False),
        ("primary", f"{p}/reads/y_R2_001.fq", False),
        ("primary", f"{p}/alignments/by_seq_center/c.bam", False),
        ("primary", f"{p}/reads/Archive/z_R1_001.fastq", False),
    ], ["BO1600701"])
    assert [g[2].rsplit("/", 1)[1] for g in got] == ["x_R1_001.fastq.gz", "x_R2_001.fastq.gz"]
    q = "/data/wes_a/2016/007/BO1600702/wes"
    a = "/Exome Archive/2016/007/BO1600702/wes"
    got = _choose(spark, [
        ("primary", f"{q}/alignments/by_seq_center/one.bam", False),
        ("primary", f"{q}/alignments/by_seq_center/two.bam", False),
        ("archive", f"{a}/alignments/by_seq_center/centre.bam", False),
    ], ["BO1600702", "BO1600703"])
    assert got == [
        ("BO1600702", "archive_center_bam", f"{a}/alignments/by_seq_center/centre.bam"),
        ("BO1600703", "none", None),
    ]


def test_assign_mates_laws(spark):
    chosen = spark.createDataFrame(
        [
            ("S1", "primary_fastq", "primary", "/r/b.fq"),
            ("S1", "primary_fastq", "primary", "/r/a.fq"),
            ("S2", "primary_fastq", "primary", "/r/x_R1_1.fq"),
            ("S2", "primary_fastq", "primary", "/r/x_R2_1.fq"),
            ("S2", "primary_fastq", "primary", "/r/y.fq"),
            ("S3", "primary_fastq", "primary", "/r/x_R1_2.fq"),
            ("S3", "primary_fastq", "primary", "/r/x_R2_1.fq"),
            ("S3", "primary_fastq", "primary", "/r/x_R1_1.fq"),
            ("S3", "primary_fastq", "primary", "/r/x_R2_2.fq"),
        ],
        "sample_id string, source_kind string, store string, path string",
    )
    got = {(r["sample_id"], r["path"]): (r["mate"], r["lane"], r["status"]) for r in rd.assign_mates(chosen).collect()}
    assert got[("S1", "/r/a.fq")] == (1, 1, "ok") and got[("S1", "/r/b.fq")] == (2, 1, "ok")
    assert {v[2] for k, v in got.items() if k[0] == "S2"} == {"rejected"}
    assert got[("S3", "/r/x_R1_2.fq")] == (1, 2, "ok") and got[("S3", "/r/x_R2_1.fq")] == (2, 1, "ok")


def test_report_freshness_statuses(spark):
    import datetime as dt

    def t(day):
        return None if day is None else dt.datetime(2020, 1, day)

    base = "/data/wes_a/2016/007/BO1600701/wes"
    aln = f"{base}/alignments/by_pipeline"
    calls = f"{base}/calls/called_by_pipeline"
    other = "/data/wes_b/2016/008/BO1600702/wes/alignments/by_pipeline"
    items = [
        (f"{aln}/BO1600701.0_bwamem.sort.rmdup.readfiltered.realn.bam", 10),
        (f"{aln}/BO1600701.old.bam", 5),  # an older BAM in the same folder: the newest one counts
        (f"{aln}/stats/cov_ccds_BO1600701_detail.txt", 8),  # written before the newest BAM
        (f"{aln}/stats/cov_hgmd_BO1600701_detail.txt", 12),
        (f"{aln}/stats/cov_ccds_BO1600701_detail.txt", 8),  # a repeated listing row
        (f"{calls}/BO1600701.extract_consensus.annotated.vcf", 20),
        (f"{calls}/stats/BO1600701.roh.tsv", 19),
        (f"{other}/BO1600702.0_bwamem.bam", None),  # no modified time
        (f"{other}/stats/ensembl_BO1600702.bedcov.csv", 3),
        ("/data/wes_b/2016/008/BO1600702/wes/calls/called_by_pipeline/stats/BO1600702.roh.tsv", 4),
    ]
    data = [("primary", p, p.rsplit("/", 1)[1], False, 10, t(d), None, None, None) for p, d in items]
    got = {
        (r["sample_id"], r["report"]): r["status"]
        for r in cat.report_freshness(spark.createDataFrame(data, ENTRY_SCHEMA)).collect()
    }
    assert got == {
        ("BO1600701", "ccds"): "stale",
        ("BO1600701", "hgmd"): "fresh",
        ("BO1600701", "roh"): "stale",
        ("BO1600702", "ensembl_bedcov"): "unknown",
        ("BO1600702", "roh"): "no_source",
    }


def test_catalog_follows_complete_listings(spark, tmp_path):
    def listing(*items):
        data = [(store, path, path.rsplit("/", 1)[1], False, size, None, None, None, None) for store, path, size in items]
        return spark.createDataFrame(data, ENTRY_SCHEMA)

    def rows(df):
        return {(r.store, r.path, r.size) for r in df.collect()}

    first = merge_catalog(listing(("primary", "/a/1.bam", 1), ("primary", "/a/2.bam", 2), ("archive", "/b/1.bam", 3)), str(tmp_path))
    second = merge_catalog(listing(("primary", "/a/2.bam", 5), ("primary", "/a/3.bam", 6)), str(tmp_path))
    assert rows(second) == {("primary", "/a/2.bam", 5), ("primary", "/a/3.bam", 6), ("archive", "/b/1.bam", 3)}
    assert len(rows(first)) == 3  # an earlier catalog still reads


def test_routes_need_one_primary_root(spark):
    def entry(root, sample, is_dir=False):
        folder = f"{root}/2016/007/{sample}"
        path = folder if is_dir else f"{folder}/wes/calls/called_by_pipeline/{sample}.0_bwamem.hc.vcf"
        return ("primary", path, path.rsplit("/", 1)[1], is_dir, 1, None, None, None, None)

    a, b = "/data/wes_a", "/data/wes_b"
    data = [entry(a, "BO1600701", True), entry(a, "BO1600701"), entry(a, "BO1600702", True), entry(b, "BO1600702", True), entry(a, "BO1600702")]
    found = {r.sample_id: (r.action, r.dest_path) for r in cat.route_outputs(None, spark.createDataFrame(data, ENTRY_SCHEMA)).collect()}
    assert found == {"BO1600701": ("in_place", data[1][1]), "BO1600702": ("ambiguous", None)}


def test_results_are_copied_and_verified(spark, tmp_path):
    source, target, table = (str(tmp_path / name) for name in ("source", "target", "table"))
    folder = "2016/007/BO1600701/wes/calls/called_by_pipeline"
    names = [f"BO1600701.{i}_bwamem.hc.vcf" for i in range(4)]
    for name in names[:3]:
        file = tmp_path / f"source/data/wes_b/{folder}/{name}"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(name)
    there = tmp_path / f"target/data/wes_a/{folder}/{names[1]}"
    there.parent.mkdir(parents=True)
    there.write_text("other")
    wrong = [None, None, "0" * 32, None]
    items = [("primary", f"/data/wes_b/{folder}/{name}", False, 9, md5) for name, md5 in zip(names, wrong, strict=True)]
    _entries(spark, [("primary", "/data/wes_a/2016/007/BO1600701", True), *items]).write.parquet(f"{table}/store_entries.parquet")
    spark.createDataFrame([], "id long, boid string").write.parquet(f"{table}/individuals.parquet")
    found = {r.path.rsplit("/", 1)[1]: r for r in publish_realignment(spark, table, source, target).collect()}
    assert [found[name].status for name in names] == ["published", "conflict", "mismatch", "unreadable"]
    assert there.with_name(names[0]).read_text() == names[0] and there.read_text() == "other"
    digest = hashlib.md5(names[0].encode()).hexdigest()
    assert found[names[0]].md5 == digest and (there.parent / f"md5sums/{names[0]}.md5").read_text().startswith(digest)
    assert sorted(p.name for p in there.parent.iterdir()) == [*names[:2], "md5sums"]


def test_sample_index_names_each_samples_folders(spark):
    home = "/data/wes_a/2016/007/BO1600701"
    entries = _entries(spark, [("primary", home, True), ("archive", "/x/BO1600702", True), ("primary", f"{home}/wes/calls/called_by_pipeline/a.vcf", False)])
    people = spark.createDataFrame([(1, " bo1600701 "), (2, "BO16"), (3, None)], "id long, boid string")
    found = {r.sample_id: tuple(r)[1:] for r in cat.sample_index(people, entries).collect()}
    wes = f"{home}/wes"
    assert found == {
        "BO1600701": (True, "2016", "007", "01", "found", "/data/wes_a", f"{wes}/reads", f"{wes}/alignments/by_pipeline", f"{wes}/calls/called_by_pipeline"),
        "BO1600702": (False, "2016", "007", "02", "missing", None, None, None, None),
    }
