"""Read-preparation jobs: FASTQ records, sources, mates, lanes and pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.operators import alignments as aln
from exomelake.operators import catalog as cat
from exomelake.operators import reads as rd
from exomelake.operators.ordering import rank_within
from exomelake.session import job_dir
from exomelake.sources.tables import Cohort
from exomelake.sources.writers import write_text_files, write_version

PAIR_COLUMNS = ["sample_id", "read_name", "bases1", "quals1", "bases2", "quals2", "status"]


def fastq_load(spark: SparkSession, root: str) -> DataFrame:
    """FASTQ lines as records; invalid records are also stored in a quarantine table."""
    recs = rd.fastq_records(Cohort(spark, root).fastq_lines)
    out = job_dir(spark, "fastq_load", root)
    write_version(recs.filter(~F.col("valid")).select("source", "ordinal"), f"{out}/quarantine")
    return recs


def _chosen(c: Cohort) -> DataFrame:
    entries = c.store_entries
    arts = cat.select_artifacts(cat.classify_files(cat.file_entries(entries)))
    return rd.choose_sources(cat.pending_alignment(entries), arts)


def choose_read_source(spark: SparkSession, root: str) -> DataFrame:
    """Best available read input per sample awaiting alignment."""
    return _chosen(Cohort(spark, root))


def assign_mates(spark: SparkSession, root: str) -> DataFrame:
    """Mate and lane numbers of the chosen FASTQ files."""
    return rd.assign_mates(_chosen(Cohort(spark, root)))


def merge_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Reads per sample and mate in lane order."""
    c = Cohort(spark, root)
    merged = rd.merge_lanes(rd.assign_mates(_chosen(c)), rd.fastq_records(c.fastq_lines))
    return merged.select("sample_id", "mate", "rank", "lane", "read_name", "bases", "quals", "valid")


def mate_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each lane's two mate files hold the same reads in the same order."""
    c = Cohort(spark, root)
    return rd.check_mates(rd.assign_mates(_chosen(c)), rd.fastq_records(c.fastq_lines))


def _pairs_and_reasons(c: Cohort, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read pairs of the pending samples, the reason for each sample left without, and the chosen files.

    The work list (chosen files, mismatches, mates) feeds several branches, and the
    reasons look at the pairs. Each is stored below ``out`` and read from there, so that
    none is worked out again and plans stay short.
    """
    chosen = write_version(_chosen(c), f"{out}/chosen")
    checks = cat.verify_checksums(c.store_entries).select("store", "path", "status")
    bad = chosen.join(checks, ["store", "path"]).filter(F.col("status") == "mismatch").select("sample_id").distinct()
    bad = write_version(bad, f"{out}/mismatched_samples")
    usable = chosen.join(bad, "sample_id", "left_anti")
    mates = write_version(rd.assign_mates(usable), f"{out}/mates")
    fq_pairs = rd.pair_fastq_reads(rd.merge_lanes(mates, rd.fastq_records(c.fastq_lines)))
    bam_paths = usable.filter(F.col("source_kind").isin("primary_bam", "archive_center_bam")).select(
        "sample_id", F.col("path").alias("source")
    )
    bam_samples = bam_paths.join(c.alignments.select("source").distinct(), "source", "left_semi").select("sample_id")
    bam_pairs = aln.to_pairs(c.alignments.join(bam_samples, "sample_id", "left_semi")).withColumn(
        "order", F.lit(None).cast("bigint")
    )
    pairs = write_version(fq_pairs.unionByName(bam_pairs), f"{out}/pairs")
    rejected = mates.filter(F.col("status") == "rejected").select("sample_id").distinct().withColumn("rej", F.lit(True))
    # Every pending sample is among the chosen files, with the kind "none" if it has no source.
    kinds = chosen.groupBy("sample_id").agg(F.min("source_kind").alias("kind"))
    reasons = (
        kinds.join(pairs.select("sample_id").distinct(), "sample_id", "left_anti")
        .join(bad.withColumn("mismatch", F.lit(True)), "sample_id", "left")
        .join(rejected, "sample_id", "left")
        .select(
            "sample_id",
            F.when(F.col("kind") == "none", "no_source")
            .when(F.col("mismatch"), "checksum_mismatch")
            .when(F.col("rej"), "mates_rejected")
            .otherwise("no_reads")
            .alias("reason"),
        )
    )
    return pairs, reasons, chosen


def _sample_reads_folder(chosen: DataFrame) -> DataFrame:
    """The reads folder beside each pending sample's chosen input."""
    chosen = chosen.filter(F.col("path").isNotNull())
    folder = F.regexp_extract("path", r"^(.*/[^/]+/wes)/", 1)
    return chosen.groupBy("sample_id").agg(F.min(F.concat(folder, F.lit("/reads"))).alias("reads_folder"))


def export_lines(pairs: DataFrame) -> DataFrame:
    """FASTQ lines of paired reads: mate 1's read order, else read name order."""
    paired = pairs.filter(F.col("status") == "paired")
    ranked = rank_within(paired, "sample_id", [F.col("order").asc_nulls_last(), F.col("read_name")])
    return rd.fastq_text(ranked.withColumnRenamed("rank", "seq"))


def write_fastqs(lines: DataFrame, folders: DataFrame, store_root: str) -> DataFrame:
    """Two gzip mate files per sample under its reads folder."""
    target = F.concat(
        F.lit(store_root), F.col("reads_folder"), F.lit("/"), F.col("sample_id"), F.lit("_R"),
        F.col("mate").cast("string"), F.lit(".fastq.gz"),
    )
    keyed = lines.join(folders, "sample_id").withColumn("target", target).withColumn(
        "file_key", F.concat_ws("_", "sample_id", F.col("mate").cast("string"))
    )
    return write_text_files(keyed, f"{store_root}/_staging_fastq", "file_key", ["line_no"], "target", compression="gzip")


def prepare_reads(spark: SparkSession, root: str) -> DataFrame:
    """Verified read pairs of every sample awaiting alignment.

    Also stores the reason for each pending sample left without pairs and
    writes the pairs as two mate FASTQ files per sample.
    """
    c = Cohort(spark, root)
    out = job_dir(spark, "prepare_reads", root)
    pairs, reasons, chosen = _pairs_and_reasons(c, out)
    write_version(reasons, f"{out}/unpaired_samples")
    write_fastqs(export_lines(pairs), _sample_reads_folder(chosen), f"{out}/store")
    return pairs.select(*PAIR_COLUMNS)


def fastq_export(spark: SparkSession, root: str) -> DataFrame:
    """Mate FASTQ lines of every verified pair, written as gzip files per sample."""
    c = Cohort(spark, root)
    out = job_dir(spark, "fastq_export", root)
    pairs, _, chosen = _pairs_and_reasons(c, out)
    stored = write_version(export_lines(pairs), f"{out}/lines")
    write_fastqs(stored, _sample_reads_folder(chosen), f"{out}/store")
    return stored
