"""Raw reads: FASTQ records, source choice, mates, lanes and pairs.

FASTQ text arrives one row per line with its 1-based line number, so record
``k`` of a file is lines ``4k-3 .. 4k`` and its fields come from one
aggregation by ``(source, (line_no - 1) div 4)`` — no file is ever read in a
single task. Read order across lanes is computed from per-file record counts
(a tiny table) instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exomelake.functions.columns import file_name, strip_cr

# FASTQ extensions in order of preference when a store holds several.
FASTQ_EXTENSIONS = ["fastq", "fastq.bz2", "fastq.gz", "fq", "fq.bz2", "fq.gz"]


def fastq_records(fastq_lines: DataFrame) -> DataFrame:
    """One row per FASTQ record (incomplete last records included), with validity."""
    lines = fastq_lines.select(
        "source",
        (F.floor((F.col("line_no") - 1) / 4) + 1).cast("bigint").alias("ordinal"),
        ((F.col("line_no") - 1) % 4).cast("int").alias("slot"),
        strip_cr("line").alias("line"),
    )
    rec = lines.groupBy("source", "ordinal").agg(
        *[F.max(F.when(F.col("slot") == i, F.col("line"))).alias(f"l{i}") for i in range(4)],
        # Which of the four lines are there: a line listed twice counts once.
        F.bit_or(F.expr("shiftleft(1, slot)")).alias("slots"),
    )
    name = F.regexp_replace(F.regexp_extract(F.col("l0"), r"^@?(\S*)", 1), r"/[12]$", "")
    valid = (
        (F.col("slots") == 15)
        & F.coalesce(F.col("l0").startswith("@"), F.lit(False))
        & F.coalesce(F.col("l2").startswith("+"), F.lit(False))
        & F.coalesce(F.length("l1") == F.length("l3"), F.lit(False))
    )
    return rec.select(
        "source",
        "ordinal",
        F.when(F.col("l0").isNotNull(), name).alias("read_name"),
        F.col("l1").alias("bases"),
        F.col("l3").alias("quals"),
        valid.alias("valid"),
    )


def fastq_extension(name_col: str = "name"):
    """The preferred-extension rank (1-6) of a FASTQ file name, null otherwise."""
    expr = None
    # Longest suffixes first so 'fastq.gz' is not read as 'gz'.
    for ext in sorted(FASTQ_EXTENSIONS, key=len, reverse=True):
        cond = F.col(name_col).endswith("." + ext)
        rank = F.lit(FASTQ_EXTENSIONS.index(ext) + 1)
        expr = F.when(cond, rank) if expr is None else expr.when(cond, rank)
    return expr


def choose_sources(samples: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Each sample's best read input, one row per chosen file.

    Levels: primary FASTQ (preferred extension only), archive FASTQ, the
    primary store's single BAM, the archive's single centre BAM. Several BAMs
    at a level count as none; a sample with no level gets ``none``.
    """
    a = artifacts.join(samples, "sample_id", "left_semi").withColumn("name", file_name("path"))
    is_fq = F.col("kind") == "fastq"
    level = (
        F.when(is_fq & (F.col("store") == "primary"), 1)
        .when(is_fq & (F.col("store") == "archive"), 2)
        .when((F.col("kind") == "bam") & (F.col("store") == "primary"), 3)
        .when((F.col("kind") == "bam") & (F.col("store") == "archive") & (F.col("producer") == "center"), 4)
    )
    c = a.withColumn("level", level).withColumn("ext", fastq_extension()).filter(F.col("level").isNotNull())
    c = c.filter((F.col("level") >= 3) | F.col("ext").isNotNull())
    per = c.groupBy("sample_id", "level").agg(F.count(F.lit(1)).alias("n"), F.min("ext").alias("best_ext"))
    usable = per.filter((F.col("level") <= 2) | (F.col("n") == 1))
    chosen = usable.groupBy("sample_id").agg(F.min(F.struct("level", "best_ext")).alias("pick"))
    files = c.join(chosen, "sample_id").filter(
        (F.col("level") == F.col("pick.level"))
        & ((F.col("level") >= 3) | (F.col("ext") == F.col("pick.best_ext")))
    )
    kinds = F.element_at(
        F.array(*[F.lit(k) for k in ("primary_fastq", "archive_fastq", "primary_bam", "archive_center_bam")]),
        F.col("level"),
    )
    picked = files.select("sample_id", kinds.alias("source_kind"), "store", "path")
    none = samples.join(chosen, "sample_id", "left_anti").select(
        "sample_id",
        F.lit("none").alias("source_kind"),
        F.lit(None).cast("string").alias("store"),
        F.lit(None).cast("string").alias("path"),
    )
    return picked.unionByName(none)


def assign_mates(chosen: DataFrame) -> DataFrame:
    """Mate and lane numbers of each sample's chosen FASTQ files.

    Two files pair by name order. Otherwise ``_R1_``/``_R2_`` names give the
    mates and name order the lanes; a sample whose files do not split into
    two equal groups is rejected as a whole.
    """
    fq = chosen.filter(F.col("source_kind").isin("primary_fastq", "archive_fastq")).withColumn(
        "name", file_name("path")
    )
    by_sample = Window.partitionBy("sample_id")
    r1 = F.col("name").contains("_R1_")
    r2 = F.col("name").contains("_R2_")
    fq = (
        fq.withColumn("n", F.count(F.lit(1)).over(by_sample))
        .withColumn("grp", F.when(r1 & ~r2, 1).when(r2 & ~r1, 2))
        .withColumn("n1", F.count(F.when(F.col("grp") == 1, 1)).over(by_sample))
        .withColumn("n2", F.count(F.when(F.col("grp") == 2, 1)).over(by_sample))
    )
    pair_rank = F.row_number().over(Window.partitionBy("sample_id").orderBy("name", "path"))
    lane_rank = F.row_number().over(Window.partitionBy("sample_id", "grp").orderBy("name", "path"))
    two = F.col("n") == 2
    ok = two | ((F.col("n1") + F.col("n2") == F.col("n")) & (F.col("n1") == F.col("n2")))
    fq = fq.withColumn("_pair", pair_rank).withColumn("_lane", lane_rank)
    mate = F.when(two, F.col("_pair")).otherwise(F.col("grp"))
    lane = F.when(two, F.lit(1)).otherwise(F.col("_lane"))
    return fq.select(
        "sample_id",
        "path",
        F.when(ok, mate).cast("int").alias("mate"),
        F.when(ok, lane).cast("int").alias("lane"),
        F.when(ok, "ok").otherwise("rejected").alias("status"),
    )


def merge_lanes(mates: DataFrame, records: DataFrame) -> DataFrame:
    """Reads per sample and mate in lane order, ranked from 1.

    A file's records are numbered 1..n by ordinal, so a read's rank is its
    ordinal plus the record counts of the same mate's earlier lanes.
    """
    files = mates.filter(F.col("status") == "ok").select("sample_id", "mate", "lane", F.col("path").alias("source"))
    recs = records.join(files, "source")
    counts = recs.groupBy("sample_id", "mate", "lane").agg(F.max("ordinal").alias("n"))
    w = Window.partitionBy("sample_id", "mate").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0))).drop("n")
    return recs.join(offsets, ["sample_id", "mate", "lane"]).withColumn(
        "rank", (F.col("offset") + F.col("ordinal")).cast("bigint")
    ).drop("offset")


def check_mates(mates: DataFrame, records: DataFrame) -> DataFrame:
    """Per sample and lane: read counts, name mismatches and invalid records."""
    files = mates.filter(F.col("status") == "ok").select("sample_id", "mate", "lane", F.col("path").alias("source"))
    recs = records.join(files, "source")
    counts = recs.groupBy("sample_id", "lane").agg(
        F.count(F.when(F.col("mate") == 1, 1)).alias("reads1"),
        F.count(F.when(F.col("mate") == 2, 1)).alias("reads2"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
    )
    m1 = recs.filter(F.col("mate") == 1).select("sample_id", "lane", "ordinal", F.col("read_name").alias("n1"))
    m2 = recs.filter(F.col("mate") == 2).select("sample_id", "lane", "ordinal", F.col("read_name").alias("n2"))
    mism = (
        m1.join(m2, ["sample_id", "lane", "ordinal"])
        .filter(~F.col("n1").eqNullSafe(F.col("n2")))
        .groupBy("sample_id", "lane")
        .agg(F.count(F.lit(1)).alias("mismatched"))
    )
    lanes = files.join(records.select("source").distinct(), "source", "left_semi").select("sample_id", "lane").distinct()
    out = lanes.join(counts, ["sample_id", "lane"], "left").join(mism, ["sample_id", "lane"], "left")
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("reads1", "reads2", "mismatched", "invalid")}
    return out.select(
        "sample_id",
        "lane",
        *[cols[c].alias(c) for c in ("reads1", "reads2", "mismatched", "invalid")],
        ((cols["reads1"] == cols["reads2"]) & (cols["mismatched"] == 0) & (cols["invalid"] == 0)).alias("ok"),
    )


def pair_fastq_reads(merged: DataFrame) -> DataFrame:
    """Record k of mate 1 with record k of mate 2, per sample.

    ``order`` keeps mate 1's rank (mate 2's when mate 1 is absent) for
    writing the files in read order. Both mates come from one pass over the reads.
    """
    read = F.struct("read_name", "bases", "quals", "valid")
    # Reads without a rank have no partner.
    alone = F.when(F.col("rank").isNull(), F.struct("mate", "lane")).alias("alone")
    # Dealt out first, as grouping before the shuffle would sort reads for nothing.
    both = merged.repartition("sample_id", "rank").groupBy("sample_id", "rank", alone).agg(
        *(F.first(F.when(F.col("mate") == n, read), ignorenulls=True).alias(f"r{n}") for n in (1, 2))
    )
    v1, v2 = F.col("r1.valid"), F.col("r2.valid")
    status = (
        F.when(~F.coalesce(v1, F.lit(True)) | ~F.coalesce(v2, F.lit(True)), "malformed")
        .when(v1.isNull() | v2.isNull(), "orphan")
        .otherwise("paired")
    )
    return both.select(
        "sample_id",
        F.coalesce("r1.read_name", "r2.read_name").alias("read_name"),
        F.col("r1.bases").alias("bases1"),
        F.col("r1.quals").alias("quals1"),
        F.col("r2.bases").alias("bases2"),
        F.col("r2.quals").alias("quals2"),
        status.alias("status"),
        F.col("rank").alias("order"),
    )


def fastq_text(pairs: DataFrame) -> DataFrame:
    """Mate file lines for paired reads in ``seq`` order (1-based, dense)."""
    lines = pairs.select(
        "sample_id",
        "seq",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("mate"),
                        F.array(
                            F.concat(F.lit("@"), F.col("read_name"), F.lit(f"/{m}")),
                            F.col(f"bases{m}"),
                            F.lit("+"),
                            F.col(f"quals{m}"),
                        ).alias("text"),
                    )
                    for m in (1, 2)
                ]
            )
        ).alias("m"),
    )
    return lines.select(
        "sample_id",
        F.col("m.mate").alias("mate"),
        "seq",
        F.posexplode("m.text").alias("j", "line"),
    ).select(
        "sample_id", "mate", ((F.col("seq") - 1) * 4 + F.col("j") + 1).cast("bigint").alias("line_no"), "line"
    )
