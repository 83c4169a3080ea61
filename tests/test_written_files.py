"""Files that jobs write, read back: reads, annotated calls and their digests."""

from __future__ import annotations

import gzip
import hashlib
import os
from collections import defaultdict

from exomelake.plans import calls, qc, reads
from exomelake.session import job_dir
from helpers import vcf_lines


def local_files(folder: str, suffix: str) -> dict[str, str]:
    """Path of each file below a folder, by name."""
    folder = folder.removeprefix("file:")
    return {name: os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(suffix) and not name.startswith(".")}


def test_mate_files_hold_the_pairs(spark, sf0001):
    lines = defaultdict(list)
    for r in reads.fastq_export(spark, sf0001).orderBy("sample_id", "mate", "line_no").collect():
        lines[f"{r.sample_id}_R{r.mate}.fastq.gz"].append(r.line)
    written = local_files(f"{job_dir(spark, 'fastq_export', sf0001)}/store", ".fastq.gz")
    assert lines and written.keys() == lines.keys()
    for name, expected in lines.items():
        with gzip.open(written[name], "rt", newline="\n") as f:
            assert f.read().split("\n") == [*expected, ""]
    pairs = reads.prepare_reads(spark, sf0001).where("status = 'paired'").collect()
    assert sum(len(x) for x in lines.values()) == 8 * len(pairs)
    first = {r.sample_id: {(p.read_name, p.bases1, p.quals1) for p in pairs if p.sample_id == r.sample_id} for r in pairs}
    for sample, expected in first.items():
        text = lines[f"{sample}_R1.fastq.gz"]
        assert {(text[i].lstrip("@").split("/")[0].split()[0], text[i + 1], text[i + 3]) for i in range(0, len(text), 4)} == expected


def test_problems_and_quality_of_call_files(spark, tmp_path):
    record = lambda pos, ref, alt, gt, chrom="1": f"{chrom}\t{pos}\t.\t{ref}\t{alt}\t.\t.\t.\tGT\t{gt}"
    # Made-up lines, some of them broken on purpose.
    lines = [
        record(1, "A", "G", "0/1"), record(1, "A", "G", "0/1"), record("x", "A", "G", "0/1"), record(2, "A", "C,T", "1/2"), record(3, "A", "?", "0/1"),
        "1\t4\t.\tA\tG\t.", record(5, "C", "T", "./."), *[record(10 + i, "C", "T", "0/1" if i < 2 else "1/1", "X") for i in range(8)],
    ]
    vcf_lines(spark, {"/c/BO1600701.extract_consensus.vcf": lines}).write.parquet(f"{tmp_path}/vcf_lines.parquet")
    spark.createDataFrame([(1, " bo1600701", "M"), (2, None, "F")], "id long, boid string, sex string").write.parquet(f"{tmp_path}/individuals.parquet")
    assert sorted((r.line_no, r.reason) for r in calls.vcf_validate(spark, str(tmp_path)).collect()) == [(2, "repeated"), (3, "bad_pos"), (5, "bad_allele"), (6, "short")]
    (ratio,) = [r for r in qc.ti_tv_ratio(spark, str(tmp_path)).collect()]
    # A>G with and without a position and eight C>T; A>C, A>T and the unreadable A>?.
    assert (ratio.transitions, ratio.transversions) == (10, 3)
    (sex,) = qc.sex_check(spark, str(tmp_path)).collect()
    assert (sex.x_calls, sex.x_het, sex.inferred_sex, sex.registered_sex, sex.mismatch) == (8, 2, "F", ["M"], True)
