"""Cohort jobs over consensus and caller VCFs.

Each function takes a session and a cohort directory and returns the job's
result as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.operators import calls as ops
from exomelake.operators.indels import left_align
from exomelake.sources import vcf
from exomelake.sources.tables import Cohort


def _consensus(spark: SparkSession, root: str) -> DataFrame:
    return vcf.consensus_records(Cohort(spark, root).vcf_lines)


def calls_strip(spark: SparkSession, root: str) -> DataFrame:
    """Consensus records cut to fixed columns, ``info``, FORMAT and first sample."""
    return ops.strip_records(_consensus(spark, root))


def genotype_expand(spark: SparkSession, root: str) -> DataFrame:
    """FORMAT keys zipped with first-sample values, plus typed GT, AD, DP, AO."""
    return ops.expand_genotypes(_consensus(spark, root)).select(
        "source", "line_no", "gt", "ad", "dp", "ao", F.col("gfields").alias("fields")
    )


def depth_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether each consensus call carries an allele-depth key, both rules."""
    return ops.flag_depth(_consensus(spark, root)).select(
        "source", "line_no", "sample_id", "has_depth", "has_depth_interior"
    )


def repaired_calls(spark: SparkSession, root: str) -> DataFrame:
    lines = Cohort(spark, root).vcf_lines
    return ops.repair_depth(vcf.consensus_records(lines), vcf.donor_records(lines))


REPAIR_COLUMNS = [
    "sample_id",
    "source",
    "line_no",
    "chrom",
    "pos",
    "ref",
    "alt",
    "format",
    "sample_value",
    "depth_status",
    "donor_source",
    "alleles_changed",
]


def repair_depth(spark: SparkSession, root: str) -> DataFrame:
    """Consensus calls with missing allele depths filled from caller files."""
    return repaired_calls(spark, root).select(*REPAIR_COLUMNS)


def depth_repair_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sample, how many calls had depths, were repaired or stay unresolved."""
    return ops.depth_summary(repaired_calls(spark, root))


def consensus_alleles(spark: SparkSession, root: str) -> DataFrame:
    """Consensus records split per ALT allele and normalised."""
    return ops.split_alleles(_consensus(spark, root))


def allele_normalize(spark: SparkSession, root: str) -> DataFrame:
    """One row per consensus record and ALT allele, trimmed to minimal form."""
    return consensus_alleles(spark, root).select(
        "source", "line_no", "allele_index", "sample_id", "chrom", "pos", "ref", "alt"
    )


def indel_left_align(spark: SparkSession, root: str) -> DataFrame:
    """Consensus alleles with every pure indel moved to its leftmost equivalent position.

    The same insertion or deletion in a repeat is written at different
    positions by different callers and frequency sources; the leftmost form
    against the genome tiles lets them match. Other alleles are returned
    unchanged with ``shift`` 0.
    """
    alleles = allele_normalize(spark, root)
    return left_align(alleles, Cohort(spark, root).genome_tiles).select(
        "source", "line_no", "allele_index", "sample_id", "chrom", "pos", "ref", "alt", "shift"
    )


def caller_alleles(spark: SparkSession, root: str) -> DataFrame:
    """Normalised alleles of the fb, hc and mp caller files."""
    return ops.split_alleles(vcf.caller_records(Cohort(spark, root).vcf_lines))


def consensus_calls(spark: SparkSession, root: str, min_callers: int = 2) -> DataFrame:
    """Alleles that at least two distinct callers report, per sample."""
    alleles = caller_alleles(spark, root).select("sample_id", "caller", "chrom", "pos", "ref", "alt")
    return ops.consensus_alleles(alleles, min_callers).select(
        "sample_id", "chrom", "pos", "ref", "alt", "callers", "n_callers"
    )


def annotation_clean(spark: SparkSession, root: str) -> DataFrame:
    """INFO text with every ``(=)`` replaced by ``?``."""
    recs = _consensus(spark, root)
    return recs.select("source", "line_no", ops.clean_annotation_text(F.col("info")).alias("info"))


def sort_calls_by_coordinate(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's consensus calls ranked by contig, position and line."""
    recs = _consensus(spark, root).select("sample_id", "chrom", "pos", "source", "line_no")
    return ops.coordinate_rank(recs, ["line_no", "source"]).select(
        "sample_id", "rank", "chrom", "pos", "source", "line_no"
    )


def vcf_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of every VCF, one row per record and sample column.

    Header lines and left-out record lines (with their reason) are stored as
    their own tables beside the job's output.
    """
    from exomelake.session import job_dir
    from exomelake.sources.writers import write_version

    lines = Cohort(spark, root).vcf_lines
    out = job_dir(spark, "vcf_parse", root)
    write_version(vcf.header_lines(lines), f"{out}/headers")
    write_version(vcf.parse_rejects(lines), f"{out}/quarantine")
    return vcf.parse_vcf(lines)


def vcf_validate(spark: SparkSession, root: str) -> DataFrame:
    """Malformed VCF record lines with their first reason."""
    return vcf.vcf_problems(Cohort(spark, root).vcf_lines)


def vcf_export(spark: SparkSession, root: str) -> DataFrame:
    """Single-sample VCF text of each consensus file, written one file per sample."""
    from exomelake.session import job_dir
    from exomelake.sources.writers import write_text_files

    lines = vcf.consensus_export_lines(Cohort(spark, root).vcf_lines)
    out = job_dir(spark, "vcf_export", root)
    target = F.concat(F.lit(out + "/store"), F.col("source"))
    keyed = lines.withColumn("_key", F.sha2(F.col("source"), 256).substr(1, 16)).withColumn("_target", target)
    write_text_files(keyed, f"{out}/staging", "_key", ["line_no"], "_target")
    return lines


def caller_specific_depth(spark: SparkSession, root: str) -> DataFrame:
    """Share of each caller file's records that carry AD, AO or DP, to see what depth repair can draw on."""
    lines = Cohort(spark, root).vcf_lines
    name = F.substring_index("source", "/", -1)
    files = lines.select("source").where(vcf.is_donor_file()).distinct()
    parts = F.split(name, r"\.")
    caller = F.when(F.size(parts) > 2, F.get(parts, F.size(parts) - 2))
    shares = ops.depth_key_shares(vcf.donor_records(lines), files)
    return shares.select("source", F.get(parts, F.lit(0)).alias("sample_id"), caller.alias("caller"), "records", "pct_ad", "pct_ao", "pct_dp")


def genotype_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-sample counts of genotype classes over consensus records."""
    lines = Cohort(spark, root).vcf_lines
    recs = ops.genotype_classes(ops.expand_genotypes(vcf.consensus_records(lines)))
    counts = recs.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(F.when(F.col("gt_class") == c, 1)).alias(c) for c in ("het", "hom_alt", "multi", "hom_ref", "missing")],
    )
    samples = vcf.consensus_samples(lines)
    out = samples.join(counts, "sample_id", "left")
    cols = ["records", "het", "hom_alt", "multi", "hom_ref", "missing"]
    return out.select("sample_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def _alleles_with_copies(lines: DataFrame) -> DataFrame:
    recs = ops.expand_genotypes(vcf.consensus_records(lines))
    return ops.allele_copies(ops.split_alleles(recs))


def cohort_allele_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Allele count, number and frequency of each normalised allele in the cohort."""
    lines = Cohort(spark, root).vcf_lines
    return ops.cohort_frequencies(_alleles_with_copies(lines), vcf.consensus_samples(lines)).select(
        "chrom", "pos", "ref", "alt", "ac", "an", "carriers", "af"
    )


def approx_distinct_sites(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct normalised alleles per chromosome."""
    return ops.distinct_per_chrom(consensus_alleles(spark, root))


def caller_concordance(spark: SparkSession, root: str) -> DataFrame:
    """Shared and private normalised alleles per sample and caller pair."""
    lines = Cohort(spark, root).vcf_lines
    alleles = ops.split_alleles(vcf.caller_records(lines))
    samples = vcf.caller_files(lines).select("sample_id").distinct()
    return ops.caller_pair_counts(alleles, samples).select(
        "sample_id", "caller_a", "caller_b", "both", "only_a", "only_b", "jaccard"
    )
