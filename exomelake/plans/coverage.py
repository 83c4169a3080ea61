"""Cohort jobs over alignments and capture panels: depth, coverage, QC, order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.functions.columns import contig_rank, norm_chrom
from exomelake.operators import alignments as aln
from exomelake.operators import coverage as cov
from exomelake.operators.ordering import rank_within
from exomelake.sources.alignments import distinct_records, load_alignments
from exomelake.sources.tables import Cohort

ON_TARGET_PANEL = "agilent"


def _samples(c: Cohort) -> DataFrame:
    return c.alignments.select("sample_id").distinct()


def _runs(c: Cohort) -> DataFrame:
    return cov.depth_runs(cov.blocks(cov.depth_records(c.alignments)))


def panel_load(spark: SparkSession, root: str) -> DataFrame:
    """The six capture panels as typed target regions."""
    return cov.parse_panels(Cohort(spark, root).bed_lines)


def panel_merge(spark: SparkSession, root: str) -> DataFrame:
    """Each panel's regions merged into disjoint runs."""
    return cov.merge_regions(panel_load(spark, root))


def base_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per-sample read depth as maximal runs of equal depth."""
    return _runs(Cohort(spark, root))


def region_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Depth sum and mean per sample and panel region (zero when uncovered)."""
    c = Cohort(spark, root)
    regions = cov.parse_panels(c.bed_lines)
    out = cov.region_sums(_runs(c), regions, _samples(c))
    return out.select("sample_id", "panel", "region_id", "chrom", "start", "stop", "depth_sum", "mean_depth")


def exon_low_coverage(spark: SparkSession, root: str, threshold: float = 20.0) -> DataFrame:
    """Coding exon regions (ccds panel) with mean depth below ``threshold`` per sample."""
    c = Cohort(spark, root)
    regions = (
        cov.parse_panels(c.bed_lines)
        .filter((F.col("panel") == "ccds") & (F.col("stop") > F.col("start")))
        .dropDuplicates(["chrom", "start", "stop", "name"])
    )
    out = cov.region_sums(_runs(c), regions, _samples(c))
    return out.filter(F.col("mean_depth") < threshold).select(
        "sample_id", "chrom", "start", "stop", F.col("name").alias("gene"), "mean_depth"
    )


def gene_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Mean depth and share of coding bases at 20x per sample and gene, for clinical reports."""
    c = Cohort(spark, root)
    return cov.gene_depths(_runs(c), _panel_regions(c, "ccds"), _samples(c))


def insert_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's histogram of insert sizes with its quartiles."""
    return aln.insert_sizes(Cohort(spark, root).alignments)


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Target size, mean depth and shares at 1/10/20/30x per sample and panel."""
    c = Cohort(spark, root)
    targets = cov.merge_regions(cov.parse_panels(c.bed_lines))
    return cov.target_summary(_runs(c), targets, _samples(c))


def _histogram(c: Cohort) -> DataFrame:
    targets = cov.merge_regions(cov.parse_panels(c.bed_lines))
    return cov.depth_histogram(_runs(c), targets, _samples(c))


def coverage_curve(spark: SparkSession, root: str) -> DataFrame:
    """Depth histogram over target bases and share at each depth or more."""
    curve = cov.coverage_curve(_histogram(Cohort(spark, root)))
    return curve.select(
        "sample_id", F.col("panel"), F.col("depth").cast("int"), "bases", "bases_at_least", "share_at_least"
    )


def approx_depth_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of target-base depth per sample and panel."""
    return cov.depth_quantiles(_histogram(Cohort(spark, root))).select("sample_id", "panel", "p50", "p90")


def coverage_uniformity(spark: SparkSession, root: str) -> DataFrame:
    """How evenly each sample's reads cover each panel's target: fold-80 penalty and share near the mean.

    A capture with a long low-depth tail needs far more sequencing to reach
    a depth everywhere; the fold-80 penalty says how much more, and the share
    of bases within 20% of the mean says how flat the coverage is.
    """
    return cov.depth_uniformity(_histogram(Cohort(spark, root)))


def read_filter(spark: SparkSession, root: str) -> DataFrame:
    """Alignment records fit for calling."""
    return aln.filter_reads(Cohort(spark, root).alignments).select(
        "source", "sample_id", "qname", "flag", "chrom", "pos", "mapq", "cigar"
    )


def _panel_regions(c: Cohort, panel: str) -> DataFrame:
    return cov.parse_panels(c.bed_lines).filter(F.col("panel") == panel)


def reads_on_target(spark: SparkSession, root: str, panel: str = ON_TARGET_PANEL) -> DataFrame:
    """Mapped records overlapping a capture panel's regions."""
    c = Cohort(spark, root)
    records = distinct_records(c.alignments, ["source", "sample_id", "qname", "flag", "rname", "pos", "cigar"])
    return aln.on_target(records, _panel_regions(c, panel)).select("source", "sample_id", "qname", "flag", "chrom", "pos")


def remove_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """PCR duplicate marks per read pair."""
    return aln.mark_duplicates(Cohort(spark, root).alignments)


def alignment_qc(spark: SparkSession, root: str, panel: str = ON_TARGET_PANEL) -> DataFrame:
    """Per-sample records, mapped share, duplicate share, on-target share, median insert."""
    c = Cohort(spark, root)
    primary = c.alignments.filter(F.col("flag").bitwiseAND(0x100 | 0x800) == 0)
    recs = distinct_records(primary, ["sample_id", "flag", "rname", "pos", "cigar", "tlen"])
    mapped = F.col("flag").bitwiseAND(0x4) == 0
    counts = recs.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(mapped, 1)).alias("mapped")
    )
    dups = (
        aln.mark_duplicates(c.alignments)
        .groupBy("sample_id")
        .agg(F.count(F.lit(1)).alias("pairs"), F.count(F.when(F.col("duplicate"), 1)).alias("dup_pairs"))
    )
    on = (
        aln.on_target(recs, _panel_regions(c, panel))
        .groupBy("sample_id")
        .agg(F.count(F.lit(1)).alias("on_target"))
    )
    inserts = recs.filter(
        mapped & (F.col("flag").bitwiseAND(0x40) != 0) & (F.col("flag").bitwiseAND(0x2) != 0) & (F.col("tlen") != 0)
    ).select("sample_id", F.abs("tlen").cast("bigint").alias("insert"))
    med = aln.lower_median(inserts, "sample_id", "insert")
    out = (
        _samples(c)
        .join(counts, "sample_id", "left")
        .join(dups, "sample_id", "left")
        .join(on, "sample_id", "left")
        .join(med, "sample_id", "left")
    )
    records = F.coalesce(F.col("records"), F.lit(0))
    mapped_n = F.coalesce(F.col("mapped"), F.lit(0))
    return out.select(
        "sample_id",
        records.cast("bigint").alias("records"),
        mapped_n.cast("bigint").alias("mapped"),
        F.when(records > 0, 100.0 * mapped_n / records).alias("pct_mapped"),
        F.when(F.col("pairs") > 0, 100.0 * F.col("dup_pairs") / F.col("pairs")).alias("pct_duplicate"),
        F.when(mapped_n > 0, 100.0 * F.coalesce(F.col("on_target"), F.lit(0)) / mapped_n).alias("pct_on_target"),
        F.col("median").cast("bigint").alias("median_insert"),
    )


def alignment_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed alignment records with normalised contigs and validity."""
    return load_alignments(Cohort(spark, root).alignments)


def alignments_to_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Read pairs recovered from primary alignment records."""
    return aln.to_pairs(Cohort(spark, root).alignments)


def sort_by_read_name(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's records ranked by read name, mate, flag, contig and position."""
    recs = distinct_records(Cohort(spark, root).alignments).select(
        "sample_id",
        "qname",
        "flag",
        F.regexp_replace("rname", "^chr", "").alias("chrom"),
        "pos",
    )
    mate = (
        F.when(F.col("flag").bitwiseAND(0x40) != 0, 1)
        .when(F.col("flag").bitwiseAND(0x80) != 0, 2)
        .otherwise(0)
    )
    recs = recs.withColumn("_mate", mate)
    order = [F.col("qname"), F.col("_mate"), F.col("flag"), F.col("chrom").asc_nulls_last(), F.col("pos").asc_nulls_last()]
    return rank_within(recs, "sample_id", order).select("sample_id", "rank", "qname", "flag", "chrom", "pos")


def sort_alignments_by_coordinate(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's records ranked by contig order, position, read name and flag."""
    recs = distinct_records(Cohort(spark, root).alignments).select(
        "sample_id", "qname", "flag", norm_chrom("rname").alias("chrom"), "pos"
    )
    missing = F.col("chrom").isNull() | F.col("pos").isNull()
    recs = recs.withColumn("_last", missing.cast("int")).withColumn("_crank", contig_rank("chrom"))
    order = [F.col("_last"), F.col("_crank"), F.col("chrom"), F.col("pos"), F.col("qname"), F.col("flag")]
    return rank_within(recs, "sample_id", order).select("sample_id", "rank", "chrom", "pos", "qname", "flag")


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """All coverage reports of the cohort; stores the ones not yet stored.

    Depth runs are computed once and shared by the summary, the depth curves
    and the per-region sums. Reports listed by ``pending_reports`` are
    written per (report, sample) partition with dynamic overwrite, so a
    rerun rewrites the same partitions and other samples' reports stay.
    """
    from exomelake.operators.catalog import pending_reports
    from exomelake.session import job_dir
    from exomelake.sources.writers import write_partitioned, write_version

    c = Cohort(spark, root)
    out = job_dir(spark, "coverage_report", root)
    runs = _runs(c).persist()
    samples = _samples(c)
    regions = cov.parse_panels(c.bed_lines)
    targets = cov.merge_regions(regions)
    summary = write_version(cov.target_summary(runs, targets, samples), f"{out}/summary")

    pending = pending_reports(c.store_entries).select("sample_id", "report").distinct()
    curve = cov.coverage_curve(cov.depth_histogram(runs, targets, samples)).withColumnRenamed("panel", "report")
    curve = curve.join(pending, ["sample_id", "report"], "left_semi")
    write_partitioned(curve.drop("target_bases"), f"{out}/reports/depth_curve", ["report", "sample_id"])
    ens = cov.region_sums(runs, regions.filter(F.col("panel") == "ensembl"), samples).join(
        pending.filter(F.col("report") == "ensembl_bedcov"), "sample_id", "left_semi"
    )
    write_partitioned(ens, f"{out}/reports/ensembl_bedcov", ["sample_id"])
    runs.unpersist()
    return summary
