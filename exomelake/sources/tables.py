"""Reading the cohort's Parquet tables by name.

A cohort directory holds one Parquet dataset per table (``vcf_lines.parquet``,
``alignments.parquet`` ...). Readers only declare the scan; Catalyst prunes
columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COHORT_TABLES = (
    "individuals",
    "call_sets",
    "store_entries",
    "vcf_lines",
    "alignments",
    "fastq_lines",
    "bed_lines",
    "gene_models",
    "genome_tiles",
    "allele_freqs",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under the cohort directory ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Cohort:
    """Lazy accessor for the tables of one cohort directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in COHORT_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
