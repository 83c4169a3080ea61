"""VCF text as tables.

VCF files arrive as one row per line (``source``, ``line_no``, ``line``). These
readers split header from records and records into typed columns with plain
Spark expressions, so a cohort's files are parsed in parallel by line rather
than one file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exomelake.functions.columns import file_name, int_or_null, norm_chrom, sample_of_file, strip_cr
from exomelake.operators.ordering import rank_within

CONSENSUS_SUFFIX = ".extract_consensus.vcf"
ANNOTATED_SUFFIX = ".extract_consensus.annotated.vcf"
# Caller files beside the consensus: '<sample>.0_bwamem.<caller>.vcf'.
CALLER_FILE_PATTERN = r"^([^.]+)\.0_bwamem\.(fb|hc|mp)\.vcf$"
CALLERS = ("fb", "hc", "mp")


def record_lines(vcf_lines: DataFrame) -> DataFrame:
    """Non-header lines with the trailing CR removed and split on tab.

    Columns: source, line_no, line, fields (array<string>), n_fields.
    """
    text = strip_cr("line")
    return (
        vcf_lines.select("source", "line_no", text.alias("line"))
        .filter(~F.col("line").startswith("#"))
        .withColumn("fields", F.split("line", "\t"))
        .withColumn("n_fields", F.size("fields"))
    )


def header_lines(vcf_lines: DataFrame) -> DataFrame:
    """Header lines (``##`` meta lines and the ``#CHROM`` line), CR removed."""
    return vcf_lines.select("source", "line_no", strip_cr("line").alias("line")).filter(
        F.col("line").startswith("#")
    )


def _typed_fixed_columns(df: DataFrame) -> DataFrame:
    f = F.col("fields")
    return (
        df.withColumn("chrom_raw", F.get(f, 0))
        .withColumn("chrom", norm_chrom(F.get(f, 0)))
        .withColumn("pos", int_or_null(F.get(f, 1)))
        .withColumn("id", F.get(f, 2))
        .withColumn("ref", F.get(f, 3))
        .withColumn("alt", F.get(f, 4))
        .withColumn("qual", F.get(f, 5))
        .withColumn("filter", F.get(f, 6))
        .withColumn("info", F.get(f, 7))
        .withColumn("format", F.get(f, 8))
        .withColumn("sample_value", F.get(f, 9))
    )


def consensus_records(vcf_lines: DataFrame) -> DataFrame:
    """Records of consensus call files with at least ten fields.

    One row per record line (repeats kept); ``sample_id`` is the file name up to
    its first dot. Fixed columns are raw text, ``chrom`` normalised and ``pos``
    numeric (null when POS is not an integer).
    """
    lines = vcf_lines.filter(F.col("source").endswith(CONSENSUS_SUFFIX))
    recs = record_lines(lines).filter(F.col("n_fields") >= 10)
    return _typed_fixed_columns(recs).withColumn("sample_id", sample_of_file("source"))


def consensus_samples(vcf_lines: DataFrame) -> DataFrame:
    """Samples with a consensus file, whether or not it holds records."""
    return vcf_lines.filter(F.col("source").endswith(CONSENSUS_SUFFIX)).select(sample_of_file("source").alias("sample_id")).distinct()


def caller_records(vcf_lines: DataFrame) -> DataFrame:
    """Records (ten fields or more) of the per-caller files, with ``caller``."""
    name = file_name("source")
    lines = vcf_lines.filter(name.rlike(CALLER_FILE_PATTERN))
    recs = record_lines(lines).filter(F.col("n_fields") >= 10)
    return (
        _typed_fixed_columns(recs)
        .withColumn("sample_id", F.regexp_extract(file_name("source"), CALLER_FILE_PATTERN, 1))
        .withColumn("caller", F.regexp_extract(file_name("source"), CALLER_FILE_PATTERN, 2))
    )


def caller_files(vcf_lines: DataFrame) -> DataFrame:
    """Distinct caller files: source, sample_id, caller."""
    name = file_name("source")
    return (
        vcf_lines.select("source")
        .filter(name.rlike(CALLER_FILE_PATTERN))
        .distinct()
        .withColumn("sample_id", F.regexp_extract(file_name("source"), CALLER_FILE_PATTERN, 1))
        .withColumn("caller", F.regexp_extract(file_name("source"), CALLER_FILE_PATTERN, 2))
    )


def _dot_null(c):
    return F.when(c != ".", c)


def parse_vcf(vcf_lines: DataFrame) -> DataFrame:
    """Typed records of every VCF file, one row per record and sample column.

    Records with fewer than eight fields or a POS that is not a positive
    integer are left out (see ``vcf_problems`` for the quarantine). A record
    without sample columns gives one row with null sample fields. Sample names
    come from the file's ``#CHROM`` line.
    """
    recs = record_lines(vcf_lines).filter(
        (F.col("n_fields") >= 8) & F.get("fields", 1).rlike(r"^[0-9]+$")
    )
    recs = recs.filter(int_or_null(F.get("fields", 1)) > 0)
    names = (
        header_lines(vcf_lines)
        .filter(F.col("line").startswith("#CHROM"))
        .groupBy("source")
        .agg(F.min_by(F.split("line", "\t"), "line_no").alias("header"))
        .select("source", F.slice("header", F.lit(10), F.size("header")).alias("sample_names"))
    )
    f = F.col("fields")
    samples = F.when(F.col("n_fields") > 9, F.slice(f, F.lit(10), F.size(f)))
    parsed = recs.select(
        "source",
        "line_no",
        norm_chrom(F.get(f, 0)).alias("chrom"),
        F.get(f, 1).cast("bigint").alias("pos"),
        _dot_null(F.get(f, 2)).alias("id"),
        F.get(f, 3).alias("ref"),
        F.split(F.get(f, 4), ",").alias("alts"),
        F.expr("try_cast(fields[5] as double)").alias("qual_num"),
        F.get(f, 5).alias("qual_raw"),
        _dot_null(F.get(f, 6)).alias("filter"),
        _dot_null(F.get(f, 7)).alias("info"),
        F.get(f, 8).alias("format"),
        F.posexplode_outer(samples).alias("sample_index", "sample_value"),
    )
    parsed = parsed.withColumn(
        "qual", F.when(F.col("qual_raw") != ".", F.col("qual_num"))
    ).drop("qual_num", "qual_raw")
    out = parsed.join(names, "source", "left").select(
        "source",
        "line_no",
        F.col("sample_index").cast("int").alias("sample_index"),
        F.when(F.col("sample_index").isNotNull(), F.get("sample_names", F.col("sample_index"))).alias(
            "sample_name"
        ),
        "chrom",
        "pos",
        "id",
        "ref",
        "alts",
        "qual",
        "filter",
        "info",
        F.when(F.col("sample_index").isNotNull(), F.col("format")).alias("format"),
        "sample_value",
    )
    return out


def is_donor_file():
    """Whether ``source`` is a caller's VCF, which may donate allele depths."""
    name = file_name("source")
    return name.endswith(".vcf") & ~name.contains("extract")


def donor_records(vcf_lines: DataFrame) -> DataFrame:
    """Records of the per-caller VCFs that may donate allele depths.

    Donor files are ``*.vcf`` files whose name lacks ``extract``; they donate
    only to consensus files in the same folder.
    """
    lines = vcf_lines.filter(is_donor_file())
    recs = record_lines(lines).filter(F.col("n_fields") >= 10)
    return _typed_fixed_columns(recs)


ALLOWED_REF = r"^[ACGTN]+$"
ALLOWED_ALT = r"^[ACGTN*]+$"


def vcf_problems(vcf_lines: DataFrame) -> DataFrame:
    """Malformed record lines with the first reason that applies.

    Reasons: ``short`` (fewer than ten fields), ``bad_pos`` (POS not a positive
    integer), ``bad_allele`` (REF or an ALT allele empty or outside
    A/C/G/T/N, ``*`` allowed in ALT, a lone ``.`` ALT allowed) and
    ``repeated`` (equal to the file's preceding record line). Record lines
    are ranked per file over range partitions, and each meets its
    predecessor by an equi-join on (source, rank), so one very large file is
    still spread over many tasks.
    """
    ranked = rank_within(record_lines(vcf_lines), "source", [F.col("line_no")])
    prev = ranked.select("source", (F.col("rank") + 1).alias("rank"), F.col("line").alias("_prev"))
    recs = ranked.join(prev, ["source", "rank"], "left")
    f = F.col("fields")
    pos = F.get(f, 1)
    pos_ok = pos.rlike(r"^[0-9]+$") & (int_or_null(pos) > 0)
    ref = F.get(f, 3)
    alt = F.get(f, 4)
    alts_ok = (alt == ".") | F.forall(F.split(alt, ","), lambda a: a.rlike(ALLOWED_ALT))
    reason = (
        F.when(F.col("n_fields") < 10, "short")
        .when(~F.coalesce(pos_ok, F.lit(False)), "bad_pos")
        .when(~(ref.rlike(ALLOWED_REF) & alts_ok), "bad_allele")
        .when(F.col("line") == F.col("_prev"), "repeated")
    )
    return recs.select("source", "line_no", reason.alias("reason")).filter(F.col("reason").isNotNull())


def parse_rejects(vcf_lines: DataFrame) -> DataFrame:
    """Record lines ``parse_vcf`` leaves out, with the reason."""
    recs = record_lines(vcf_lines)
    pos = F.get("fields", 1)
    reason = F.when(F.col("n_fields") < 8, "short").when(
        ~F.coalesce(pos.rlike(r"^[0-9]+$") & (int_or_null(pos) > 0), F.lit(False)), "bad_pos"
    )
    return recs.select("source", "line_no", "line", reason.alias("reason")).filter(F.col("reason").isNotNull())


def consensus_export_lines(vcf_lines: DataFrame) -> DataFrame:
    """Single-sample VCF text of each consensus file, renumbered from 1.

    Meta lines in order, the ``#CHROM`` line and every record with ten fields
    or more cut to their first ten fields; shorter records are dropped.
    """
    lines = vcf_lines.filter(F.col("source").endswith(CONSENSUS_SUFFIX)).select(
        "source", "line_no", strip_cr("line").alias("line")
    )
    fields = F.split("line", "\t")
    first10 = F.array_join(F.slice(fields, 1, 10), "\t")
    kept = lines.filter(
        F.col("line").startswith("##")
        | F.col("line").startswith("#CHROM")
        | (~F.col("line").startswith("#") & (F.size(fields) >= 10))
    ).select(
        "source",
        F.col("line_no").alias("_orig"),
        F.when(F.col("line").startswith("##"), F.col("line")).otherwise(first10).alias("line"),
    )
    return rank_within(kept, "source", [F.col("_orig")]).select("source", F.col("rank").alias("line_no"), "line")
