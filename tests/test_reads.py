"""FASTQ records, lane merge, pairs and duplicate marks on small made-up reads.

Sample IDs, paths, reads, digests and records here are made up for the tests.
"""

from __future__ import annotations
from exomelake.operators import reads as rd
from exomelake.plans import reads as jobs
from exomelake.session import job_dir
from exomelake.sources.tables import Cohort
from tests.helpers import rows

ALN_SCHEMA = (
    "source string, sample_id string, qname string, flag int, rname string, pos bigint, mapq int, cigar string,"
    " rnext string, pnext bigint, tlen int, seq string, qual string, read_group string"
)


def test_fastq_records_flags_and_names(spark):
    lines = ["@r1/1 extra", "ACGT", "+", "@III", "@r2", "ACG", "+", "II", "@r3", "AC"]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "source string, line_no long, line string")
    got = rows(rd.fastq_records(df), "ordinal", "read_name", "quals", "valid")
    assert got == [(1, "r1", "@III", True), (2, "r2", "II", False), (3, "r3", None, False)]


def test_merge_lanes_ranks_across_lanes(spark):
    mates = spark.createDataFrame(
        [("S", "/l2", 1, 2, "ok"), ("S", "/l1", 1, 1, "ok")], "sample_id string, path string, mate int, lane int, status string"
    )
    lines = []
    for src, names in (("/l1", ["a", "b"]), ("/l2", ["c"])):
        for k, n in enumerate(names):
            lines += [(src, 4 * k + 1, "@" + n), (src, 4 * k + 2, "AC"), (src, 4 * k + 3, "+"), (src, 4 * k + 4, "II")]
    recs = rd.fastq_records(spark.createDataFrame(lines, "source string, line_no long, line string"))
    assert rows(rd.merge_lanes(mates, recs), "rank", "read_name") == [(1, "a"), (2, "b"), (3, "c")]


def test_mates_pair_by_rank_in_one_pass(spark):
    reads = [
        ("S", 1, 1, 1, "a", "AC", "II", True), ("S", 2, 1, 1, "b", "GT", "JJ", True),
        ("S", 1, 1, 2, "c", "AC", "II", True), ("S", 2, 1, 2, None, None, None, False),
        ("S", 2, 1, 3, "d", "AC", "II", True), ("T", 1, 1, 1, "a", "AA", "II", True),
        *(("S", mate, lane, None, "e", "AC", "II", True) for mate, lane in ((1, 1), (1, 2), (2, 1))),
    ]
    merged = spark.createDataFrame(reads, "sample_id string, mate int, lane int, rank long, read_name string, bases string, quals string, valid boolean")
    pairs = rd.pair_fastq_reads(merged)
    found = [tuple(r) for r in pairs.collect()]
    assert sorted(found, key=repr) == sorted([
        ("S", "a", "AC", "II", "GT", "JJ", "paired", 1), ("S", "c", "AC", "II", None, None, "malformed", 2),
        ("S", "d", None, None, "AC", "II", "orphan", 3), ("T", "a", "AA", "II", None, None, "orphan", 1),
        ("S", "e", "AC", "II", None, None, "orphan", None), ("S", "e", "AC", "II", None, None, "orphan", None),
        ("S", "e", None, None, "AC", "II", "orphan", None),
    ], key=repr)
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_reasons_for_missing_pairs_read_no_reads_again(spark, sf0001):
    c = Cohort(spark, sf0001)
    pairs, reasons, _ = jobs._pairs_and_reasons(c, job_dir(spark, "reasons_test", sf0001))
    pending = {r.sample_id for r in jobs.cat.pending_alignment(c.store_entries).collect()}
    without = [r.sample_id for r in reasons.collect()]
    assert sorted(without) == sorted(pending - {r.sample_id for r in pairs.select("sample_id").distinct().collect()})
    assert not [f for f in reasons.inputFiles() if f.startswith(("file:" + sf0001, "file://" + sf0001))]
