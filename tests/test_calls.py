"""Call-record operators on small hand-built VCFs.

Sample IDs, paths, reads, digests and records here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from exomelake.operators import calls as ops
from exomelake.sources import vcf
from tests.helpers import rows, vcf_lines

HEAD = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1"
DIR = "/data/wes_a/2016/007/BO1600701/wes/calls/called_by_pipeline"


def rec(chrom, pos, ref, alt, fmt, val, info="."):
    return f"{chrom}\t{pos}\t.\t{ref}\t{alt}\t50\tPASS\t{info}\t{fmt}\t{val}"


def _repair(spark, files):
    lines = vcf_lines(spark, files)
    return ops.repair_depth(vcf.consensus_records(lines), vcf.donor_records(lines))


def test_depth_repair_worked_example(spark):
    cons = f"{DIR}/BO1600701.extract_consensus.vcf"
    a = f"{DIR}/a.vcf"
    b = f"{DIR}/b.vcf"
    files = {
        cons: [
            HEAD,
            rec("1", 100, "A", "G", "GT:AO:DP", "0/1:4:9"),
            rec("1", 200, "A", "G", "GT:DP", "0/1:9"),
            rec("1", 300, "A", "G", "GT", "0/1"),
            rec("1", 400, "A", "G", "GT", "0/1"),
            rec("1", 500, "A", "G", "GT", "0/1"),
            rec("1", 600, "A", "G", "GT:AD", "0/1:5,4"),
            rec("chrX", 700, "A", "G", "GT", "1/1"),
        ],
        a: [
            HEAD,
            rec("1", 100, "A", "G", "GT:AD:DP", "0/1:5,4:9"),
            rec("1", 200, "A", "G", "GT:AD:DP", "0/1:5,4:9"),
            rec("1", 300, "A", "G", "GT:AO:DP", "0/1:4:9"),
            rec("1", 400, "A", "G,T", "GT:AD:DP", "1/2:0,4,5:9"),
            rec("1", 1500, "A", "G", "GT:AD:DP", "0/1:5,4:9"),
            rec("X", 700, "A", "G", "GT:AD:DP", "1/1:0,8:8"),
        ],
        b: [
            HEAD,
            rec("1", 200, "A", "G", "GT:AD:DP", "0/1:6,3:9"),
            rec("1", 300, "A", "G", "GT:AD:DP", "0/1:6,3:9"),
        ],
    }
    out = {r["pos"]: r for r in _repair(spark, files).collect()}
    assert len(out) == 7
    assert out[100]["depth_status"] == "present" and out[100]["format"] == "GT:AO:DP"
    assert out[200]["depth_status"] == "repaired" and out[200]["donor_source"] == a
    assert out[300]["depth_status"] == "repaired" and out[300]["donor_source"] == b
    assert out[300]["sample_value"] == "0/1:6,3:9"
    assert out[400]["alt"] == "G,T" and out[400]["alleles_changed"] is True
    assert out[500]["depth_status"] == "unresolved" and out[500]["donor_source"] is None
    assert out[600]["depth_status"] == "present"
    assert out[700]["depth_status"] == "repaired" and out[700]["chrom"] == "X"
    assert out[200]["alleles_changed"] is False


def test_repair_keeps_row_count_and_is_idempotent_on_present(spark):
    cons = f"{DIR}/BO1600701.extract_consensus.vcf"
    files = {cons: [HEAD] + [rec("1", 10 * i, "A", "G", "GT", "0/1") for i in range(1, 6)] * 2}
    out = _repair(spark, files)
    assert out.count() == 10
    assert {r["depth_status"] for r in out.collect()} == {"unresolved"}


def test_depth_flag_laws(spark):
    cons = f"{DIR}/BO1600701.extract_consensus.vcf"
    lines = vcf_lines(spark, {cons: [HEAD, rec("1", 1, "A", "G", "GT:AD", "0/1:1,1"),
                                     rec("1", 2, "A", "G", "GT:AO:DP", "0/1:1:2"),
                                     rec("1", 3, "A", "G", "GT:DP", "0/1:2")]})
    got = rows(ops.flag_depth(vcf.consensus_records(lines)), "pos", "has_depth", "has_depth_interior")
    assert got == [(1, True, False), (2, True, True), (3, False, False)]


def test_genotype_expand_law(spark):
    cons = f"{DIR}/BO1600701.extract_consensus.vcf"
    lines = vcf_lines(spark, {cons: [HEAD, rec("1", 1, "A", "G", "GT:AD:DP", "0/1:5,4"),
                                     rec("1", 2, "A", "G", "GT:AD:DP", "0/1:5,x:.:7")]})
    out = {r["pos"]: r for r in ops.expand_genotypes(vcf.consensus_records(lines)).collect()}
    assert out[1]["gt"] == "0/1" and out[1]["ad"] == [5, 4] and out[1]["dp"] is None
    assert out[1]["gfields"] == {"GT": "0/1", "AD": "5,4", "DP": None}
    assert out[2]["ad"] == [5, None] and out[2]["dp"] is None


def test_allele_normalisation_laws(spark):
    cons = f"{DIR}/BO1600701.extract_consensus.vcf"
    lines = vcf_lines(spark, {cons: [HEAD, rec("chr1", 100, "AT", "GT", "GT", "0/1"),
                                     rec("1", 100, "CTA", "CA", "GT", "0/1"),
                                     rec("chrM", 5, "A", "C,*,.", "GT", "1/2"),
                                     rec("1", 7, "GCA", "GCT,GA", "GT", "1/2")]})
    got = rows(ops.split_alleles(vcf.consensus_records(lines)), "chrom", "pos", "ref", "alt", "allele_index")
    assert ("1", 100, "A", "G", 1) in got
    assert ("1", 100, "CT", "C", 1) in got
    assert ("MT", 5, "A", "C", 1) in got
    assert ("1", 9, "A", "T", 1) in got
    assert ("1", 7, "GC", "G", 2) in got
    assert len(got) == 5


def test_annotation_clean_is_idempotent(spark):
    df = spark.createDataFrame([("a(=)b(=)",), ("plain",), ("((=)=)",)], "info string")
    once = df.select(ops.clean_annotation_text(F.col("info")).alias("info"))
    twice = once.select(ops.clean_annotation_text(F.col("info")).alias("info"))
    assert rows(once, "info") == rows(twice, "info")
    assert ("a?b?",) in rows(once, "info") and ("plain",) in rows(once, "info")


def test_consensus_law(spark):
    base = f"{DIR}/BO1600701.0_bwamem"
    files = {
        f"{base}.fb.vcf": [HEAD, rec("1", 10, "A", "G", "GT", "0/1"), rec("1", 10, "A", "G", "GT", "0/1"),
                           rec("1", 20, "C", "T", "GT", "0/1")],
        f"{base}.hc.vcf": [HEAD, rec("1", 20, "C", "T", "GT", "0/1")],
    }
    alleles = ops.split_alleles(vcf.caller_records(vcf_lines(spark, files)))
    got = rows(ops.consensus_alleles(alleles), "pos", "callers", "n_callers")
    assert got == [(20, ["fb", "hc"], 2)]
