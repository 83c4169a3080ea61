"""Cohort jobs over the store listing and the sample registry."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.functions.columns import PANELS, parent_dir, store_root
from exomelake.operators import catalog as cat
from exomelake.operators.store_tree import complete_tree
from exomelake.session import job_dir
from exomelake.sources.tables import Cohort
from exomelake.sources.writers import copy_files, last_version, write_small_files, write_version



def classified_files(spark: SparkSession, root: str) -> DataFrame:
    return cat.classify_files(cat.file_entries(Cohort(spark, root).store_entries))


def file_classify(spark: SparkSession, root: str) -> DataFrame:
    """Every listed file with its sample, kind, producer and compression."""
    return classified_files(spark, root).select("store", "path", "sample_id", "kind", "producer", "compression")


def artifact_select(spark: SparkSession, root: str) -> DataFrame:
    """Current read and alignment files, without placeholders or older runs."""
    return cat.select_artifacts(classified_files(spark, root)).select(
        "store", "path", "sample_id", "kind", "producer"
    )


def locate_samples(spark: SparkSession, root: str) -> DataFrame:
    """The one primary root holding each registered sample's folder."""
    c = Cohort(spark, root)
    samples = cat.registry_samples(c.individuals)
    return cat.locate(samples, c.store_entries).select("sample_id", "status", "root", "root_count")


def locate_cases(spark: SparkSession, root: str) -> DataFrame:
    """The one primary root holding each registered case's folder."""
    c = Cohort(spark, root)
    return cat.locate_cases(c.individuals, c.store_entries)


def _catalog_samples(files: DataFrame) -> DataFrame:
    return files.select("sample_id").filter(F.col("sample_id").isNotNull()).distinct()


def resolve_bam(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one current pipeline BAM per sample and store."""
    files = classified_files(spark, root)
    cands = cat.select_artifacts(files).filter(
        (F.col("kind") == "bam") & (F.col("producer") == "pipeline")
    )
    return cat.resolve_per_store(_catalog_samples(files), cands)


def resolve_annotated_vcf(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one non-empty annotated call file per sample and store."""
    files = classified_files(spark, root)
    cands = files.filter(F.col("kind") == "annotated_vcf")
    return cat.resolve_per_store(_catalog_samples(files), cands, with_empty=True)


def samples_without_calls(spark: SparkSession, root: str) -> DataFrame:
    """Registry individuals with no loaded call set."""
    c = Cohort(spark, root)
    return cat.samples_without_calls(c.individuals, c.call_sets)


def audit_missing_calls(spark: SparkSession, root: str) -> DataFrame:
    """Registered samples without calls, where their folder lies and what awaits calling."""
    c = Cohort(spark, root)
    return cat.audit_missing_calls(c.individuals, c.call_sets, c.store_entries)


def missing_call_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Found samples without calls whose backlog is a BAM, FASTQ or nothing."""
    audit = audit_missing_calls(spark, root)
    return audit.filter((F.col("status") == "found") & (F.col("backlog") != "vcf")).select(
        "sample_id", "root", "backlog"
    )


def pending_annotation(spark: SparkSession, root: str) -> DataFrame:
    """Consensus files still lacking a non-empty annotated sibling."""
    return cat.pending_annotation(Cohort(spark, root).store_entries)


def pending_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Samples with a folder but no pipeline BAM in either store."""
    return cat.pending_alignment(Cohort(spark, root).store_entries)


def pending_reports(spark: SparkSession, root: str) -> DataFrame:
    """Coverage reports not yet stored beside each primary pipeline BAM."""
    return cat.pending_reports(Cohort(spark, root).store_entries)


def report_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Stored coverage and homozygosity reports, each marked stale when older than its source file.

    A report written before its BAM or annotated VCF was replaced (a
    realignment, a re-annotation) describes data that no longer exists and
    has to be rebuilt.
    """
    return cat.report_freshness(Cohort(spark, root).store_entries)


def verify_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Sidecar digest checks of every transferred data file."""
    return cat.verify_checksums(Cohort(spark, root).store_entries)


def checksum_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A digest for every data file: sidecar, else the store's own.

    Files whose digest came from the store get a new ``md5sums/<name>.md5``
    sidecar, written from the executors into the job's store mirror.
    """
    out = job_dir(spark, "checksum_manifest", root)
    stored = write_version(cat.checksum_manifest(Cohort(spark, root).store_entries), f"{out}/manifest")
    sidecars = stored.filter(F.col("origin") == "computed").select(
        F.concat(F.lit(f"{out}/store"), parent_dir("path"), F.lit("/md5sums/"), F.col("name"), F.lit(".md5")).alias(
            "target"
        ),
        F.concat(F.col("md5"), F.lit("  "), F.col("name"), F.lit("\n")).alias("text"),
    )
    write_version(write_small_files(sidecars), f"{out}/sidecars_written")
    return stored.select("store", "path", "md5", "origin")


def store_sync_plan(spark: SparkSession, root: str) -> DataFrame:
    """Copy directions and conflicts between the primary store and the archive."""
    return cat.store_sync_plan(Cohort(spark, root).store_entries)


def registry_import(spark: SparkSession, root: str) -> DataFrame:
    """Registry individuals with normalised IDs, validity, duplicates and call-set counts.

    Writes the snapshot table and a quarantine of rows whose ID is invalid.
    """
    c = Cohort(spark, root)
    out = job_dir(spark, "registry_import", root)
    snap = cat.import_registry(c.individuals, c.call_sets).select(
        "id", "boid", "sample_id", "valid", "call_set_count", "duplicate"
    )
    stored = write_version(snap, f"{out}/snapshot")
    write_version(stored.filter(~F.col("valid")), f"{out}/quarantine")
    return stored


def catalog_rows(store_entries: DataFrame) -> DataFrame:
    """Catalog rows of a listing: one per (store, path) with class and file facts."""
    files = cat.classify_files(cat.file_entries(store_entries))
    return files.select(
        "store", "path", "sample_id", "kind", "producer", "compression", "size", "modified", "content_md5"
    )


def merge_catalog(listing: DataFrame, catalog_path: str) -> DataFrame:
    """Merge a complete listing into the catalog keyed by (store, path), and return the catalog.

    Listed stores are taken from the listing as a whole, which inserts new paths,
    updates changed ones and drops those it no longer has; stores absent from the
    listing keep their rows. Each merge writes a new version beside the
    earlier ones, so a catalog read before still reads, and a merge that fails
    leaves the last one in place.
    """
    spark = listing.sparkSession
    rows = catalog_rows(listing)
    number = last_version(spark, catalog_path)
    if number:
        before = spark.read.parquet(f"{catalog_path}/{number:08d}")
        rows = rows.unionByName(before.join(listing.select("store").distinct(), "store", "left_anti"))
    return write_version(rows, catalog_path)


def catalog_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Merge the store listing into the file catalog and return the catalog."""
    out = job_dir(spark, "catalog_refresh", root)
    return merge_catalog(Cohort(spark, root).store_entries, f"{out}/versions").select(
        "store", "path", "sample_id", "kind", "producer", "compression", "size", "modified", "content_md5"
    )


def store_tree(spark: SparkSession, root: str) -> DataFrame:
    """Both stores' complete folder trees with each folder's number of files and bytes."""
    return complete_tree(Cohort(spark, root).store_entries)


def output_route(spark: SparkSession, root: str) -> DataFrame:
    """Where each pipeline result file belongs in the primary store.

    Result files are the pipeline's caller and consensus VCFs and its BAM
    and index. VCFs go to the sample's call folder and
    the BAM and BAI to ``<sample folder>/alignments/by_pipeline`` under the
    sample's primary root. Files of samples without a single primary root get a
    status and no destination.
    """
    c = Cohort(spark, root)
    return cat.route_outputs(c.individuals, c.store_entries)


def publish_realignment(spark: SparkSession, root: str, source: str = "", target: str | None = None) -> DataFrame:
    """Copy result files to their sample's folders in the primary store, and report each one's digest and status.

    Listed paths are read below ``source`` and written below ``target``, by
    default the job's store mirror. Files that the listing shows at their destination
    aren't copied again.
    """
    c = Cohort(spark, root)
    out = job_dir(spark, "publish_realignment", root)
    status = cat.publish_status(cat.route_outputs(c.individuals, c.store_entries), c.store_entries)
    files = status.withColumn("source", F.concat(F.lit(source), "path")).withColumn(
        "target", F.concat(F.lit(f"{out}/store" if target is None else target), "dest_path")
    )
    # Stored, so that reading the report again copies nothing.
    report = f"{out}/reports/{uuid.uuid4().hex}"
    copy_files(files).drop("source", "target").write.parquet(report)
    return spark.read.parquet(report)


def sample_index(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's year, case and individual, and its folders for reads, alignments and calls."""
    c = Cohort(spark, root)
    return cat.sample_index(c.individuals, c.store_entries)


def select_samples_by_year(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Distinct registered samples of one sequencing year."""
    return cat.samples_of_year(Cohort(spark, root).individuals, year)


def _flag(c: str):
    return F.coalesce(F.col(c) == 1, F.lit(False))


def sample_status(spark: SparkSession, root: str) -> DataFrame:
    """One status row per sample across registry and both stores."""
    c = Cohort(spark, root)
    entries = c.store_entries
    registered = cat.registry_samples(c.individuals, validate=True).withColumn("registered", F.lit(True))
    folders = cat.folder_entries(entries).filter(F.col("name").rlike(r"^BO[0-9]{7}$"))
    folder_counts = (
        folders.withColumn("root", store_root("path"))
        .filter(F.col("root").isNotNull())
        .groupBy(F.col("name").alias("sample_id"))
        .agg(F.count_distinct("root").cast("int").alias("folders"))
    )
    files = cat.classify_files(cat.file_entries(entries)).filter(F.col("sample_id").isNotNull())
    arts = cat.select_artifacts(files)
    art_flags = arts.groupBy("sample_id").agg(
        F.max((F.col("kind") == "fastq").cast("int")).alias("_reads"),
        F.max(((F.col("kind") == "bam") & (F.col("producer") == "pipeline")).cast("int")).alias("_bam"),
    )
    file_flags = files.groupBy("sample_id").agg(
        F.max((F.col("kind") == "consensus_vcf").cast("int")).alias("_cons"),
        F.max(((F.col("kind") == "annotated_vcf") & (F.col("size") > 0)).cast("int")).alias("_ann"),
    )
    stored = files.filter((F.col("store") == "primary") & (F.col("size") > 0))
    report_name = None
    for p in PANELS:
        cond = F.col("name") == F.concat(F.lit(f"cov_{p}_"), F.col("sample_id"), F.lit("_detail.txt"))
        report_name = F.when(cond, F.lit(p)) if report_name is None else report_name.when(cond, F.lit(p))
    report_name = report_name.when(
        F.col("name") == F.concat(F.lit("ensembl_"), F.col("sample_id"), F.lit(".bedcov.csv")),
        F.lit("ensembl_bedcov"),
    )
    reports = (
        stored.filter(F.col("path").contains("/alignments/by_pipeline/stats/"))
        .withColumn("report", report_name)
        .filter(F.col("report").isNotNull())
        .groupBy("sample_id")
        .agg(F.count_distinct("report").cast("int").alias("reports_done"))
    )
    samples = (
        registered.select("sample_id")
        .unionByName(folder_counts.select("sample_id"))
        .distinct()
    )
    out = (
        samples.join(registered, "sample_id", "left")
        .join(folder_counts, "sample_id", "left")
        .join(art_flags, "sample_id", "left")
        .join(file_flags, "sample_id", "left")
        .join(reports, "sample_id", "left")
    )
    return out.select(
        "sample_id",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        F.coalesce(F.col("folders"), F.lit(0)).alias("folders"),
        _flag("_reads").alias("has_reads"),
        _flag("_bam").alias("has_bam"),
        _flag("_cons").alias("has_consensus"),
        _flag("_ann").alias("has_annotation"),
        F.coalesce(F.col("reports_done"), F.lit(0)).alias("reports_done"),
    )
