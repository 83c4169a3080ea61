"""Storing per-sample report tables without clobbering other samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.operators import calls as ops
from exomelake.operators import coverage as cov
from exomelake.session import job_dir
from exomelake.sources import vcf
from exomelake.sources.tables import Cohort
from exomelake.sources.writers import write_partitioned


def store_report(df: DataFrame, table: str, report: str) -> None:
    """Write ``df`` as report ``report`` under ``table``, one partition per sample.

    Dynamic partition overwrite replaces only the (report, sample) partitions
    present in ``df``; reruns are idempotent and concurrent jobs writing other
    samples or reports never remove each other's partitions.
    """
    write_partitioned(df.withColumn("report", F.lit(report)), table, ["report", "sample_id"])


def report_store(spark: SparkSession, root: str) -> DataFrame:
    """Store per-sample coverage and genotype reports; return what the table holds.

    Returns one row per stored (report, sample) partition with its row count.
    """
    c = Cohort(spark, root)
    table = f"{job_dir(spark, 'report_store', root)}/reports"
    samples = c.alignments.select("sample_id").distinct()
    runs = cov.depth_runs(cov.blocks(cov.depth_records(c.alignments)))
    targets = cov.merge_regions(cov.parse_panels(c.bed_lines))
    store_report(cov.target_summary(runs, targets, samples), f"{table}/coverage_summary", "coverage_summary")
    genos = ops.genotype_classes(ops.expand_genotypes(vcf.consensus_records(c.vcf_lines)))
    counts = genos.groupBy("sample_id", "gt_class").agg(F.count(F.lit(1)).alias("records"))
    store_report(counts, f"{table}/genotype_classes", "genotype_classes")
    stored = [
        spark.read.parquet(f"{table}/{name}").groupBy("report", "sample_id").agg(F.count(F.lit(1)).alias("rows"))
        for name in ("coverage_summary", "genotype_classes")
    ]
    return stored[0].unionByName(stored[1])
