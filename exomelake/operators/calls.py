"""Operators over consensus and caller call records.

All operators take and return DataFrames of records as produced by
``exomelake.sources.vcf``; they chain with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exomelake.functions.columns import contig_rank, has_key, parent_dir
from exomelake.functions.alleles import normalise_allele_columns
from exomelake.operators.ordering import rank_within

DEPTH_KEYS = ("AD", "AO", "AC")


# --------------------------------------------------------------------------- strip


def strip_records(records: DataFrame) -> DataFrame:
    """Fixed columns, the literal ``info``, FORMAT and the first sample only."""
    f = F.col("fields")
    line = F.concat_ws(
        "\t", F.slice(f, 1, 7), F.lit("info"), F.get(f, 8), F.get(f, 9)
    )
    return records.select("sample_id", "source", "line_no", line.alias("line"))


def clean_annotation_text(c):
    """Replace every ``(=)`` with ``?`` so annotation text is safe in INFO."""
    return F.replace(c, F.lit("(=)"), F.lit("?"))


# --------------------------------------------------------------------------- genotype fields


def genotype_fields(format_col: str = "format", value_col: str = "sample_value"):
    """Map of FORMAT keys to first-sample values.

    Key i pairs with value i; keys without a value and values ``.`` give null;
    values without a key are dropped; a repeated key keeps its first value.
    """
    expr = f"""
    map_from_entries(transform(
      filter(
        transform(split({format_col}, ':'), (k, i) -> named_struct(
          'k', k,
          'v', case when i < size(split(coalesce({value_col}, ''), ':'))
                     and {value_col} is not null
                     and get(split({value_col}, ':'), i) != '.'
                    then get(split({value_col}, ':'), i) end,
          'i', i)),
        e -> array_position(split({format_col}, ':'), e.k) = e.i + 1),
      e -> named_struct('key', e.k, 'value', e.v)))
    """
    return F.expr(expr)


def _int_list_expr(c: str) -> "F.Column":
    return F.expr(
        f"transform(split({c}, ','), x -> case when x rlike '^[+-]?[0-9]+$' then try_cast(x as int) end)"
    )


def expand_genotypes(records: DataFrame) -> DataFrame:
    """Add ``fields`` map plus typed ``gt``, ``ad``, ``dp`` and ``ao``."""
    out = records.withColumn("gfields", genotype_fields())
    m = F.col("gfields")
    out = (
        out.withColumn("gt", m.getItem("GT"))
        .withColumn("_ad", m.getItem("AD"))
        .withColumn("_ao", m.getItem("AO"))
        .withColumn("_dp", m.getItem("DP"))
    )
    return (
        out.withColumn("ad", F.when(F.col("_ad").isNotNull(), _int_list_expr("_ad")))
        .withColumn("ao", F.when(F.col("_ao").isNotNull(), _int_list_expr("_ao")))
        .withColumn(
            "dp", F.when(F.col("_dp").rlike(r"^[+-]?[0-9]+$"), F.expr("try_cast(_dp as int)"))
        )
        .drop("_ad", "_ao", "_dp")
    )


def genotype_alleles(gt_col: str = "gt"):
    """GT split into allele strings, phased and unphased alike."""
    return F.split(F.regexp_replace(F.col(gt_col), r"\|", "/"), "/")


# --------------------------------------------------------------------------- depth


def flag_depth(records: DataFrame) -> DataFrame:
    """``has_depth``: FORMAT has a whole key AD, AO or AC (DP does not count).

    ``has_depth_interior`` keeps the older substring rule, which only sees a
    key with a colon on both sides.
    """
    fmt = F.coalesce(F.col("format"), F.lit(""))
    interior = fmt.contains(":AD:") | fmt.contains(":AO:") | fmt.contains(":AC:")
    return records.withColumn("has_depth", has_key("format", DEPTH_KEYS)).withColumn(
        "has_depth_interior", interior
    )


def depth_key_shares(records: DataFrame, files: DataFrame) -> DataFrame:
    """(source, records, pct_ad, pct_ao, pct_dp) for each of ``files``: how many of its records carry each depth key."""
    usable = (F.col("format") != "") & (F.col("sample_value") != "")
    carried = [F.count(F.when(usable & has_key("format", (k,)), 1)).alias(k) for k in ("AD", "AO", "DP")]
    out = files.join(records.groupBy("source").agg(F.count(F.lit(1)).alias("records"), *carried), "source", "left")
    return out.select("source", F.coalesce("records", F.lit(0)).alias("records"), *[(100 * F.col(k) / F.col("records")).alias(f"pct_{k.lower()}") for k in ("AD", "AO", "DP")])


def depth_donors(caller_recs: DataFrame) -> DataFrame:
    """First donor record per (folder, chrom, pos) carrying an AD key.

    Donors are ranked by source then line number; ``min`` over a struct with
    that order keeps the first one, computed as a partial (map-side)
    aggregation, so hot sites never gather all their donors in one task.
    """
    usable = caller_recs.filter(
        F.col("pos").isNotNull()
        & (F.coalesce(F.col("format"), F.lit("")) != "")
        & (F.coalesce(F.col("sample_value"), F.lit("")) != "")
        & has_key("format", ("AD",))
    )
    return (
        usable.withColumn("folder", parent_dir("source"))
        .groupBy("folder", "chrom", "pos")
        .agg(
            F.min(
                F.struct(
                    F.col("source").alias("d_source"),
                    F.col("line_no").alias("d_line_no"),
                    F.col("ref").alias("d_ref"),
                    F.col("alt").alias("d_alt"),
                    F.col("format").alias("d_format"),
                    F.col("sample_value").alias("d_sample_value"),
                )
            ).alias("donor")
        )
    )


def repair_depth(consensus: DataFrame, donor_records: DataFrame) -> DataFrame:
    """Fill missing allele depths from the first same-folder donor with AD.

    A call with a depth key passes as ``present``. Otherwise the first donor at
    the same normalised chrom and POS supplies REF, ALT, FORMAT and the sample
    field together (``repaired``); with none the call is ``unresolved``. The
    row count never changes.
    """
    donors = depth_donors(donor_records)
    calls = flag_depth(consensus).withColumn("folder", parent_dir("source"))
    need = ~F.col("has_depth")
    joined = calls.alias("c").join(
        donors.alias("d"),
        (F.col("c.folder") == F.col("d.folder"))
        & (F.col("c.chrom") == F.col("d.chrom"))
        & (F.col("c.pos") == F.col("d.pos"))
        & ~F.col("c.has_depth"),
        "left",
    )
    d = F.col("d.donor")
    repaired = need & d.isNotNull()
    status = F.when(~need, F.lit("present")).when(repaired, F.lit("repaired")).otherwise(
        F.lit("unresolved")
    )

    def pick(donor_field: str, own: str):
        return F.when(repaired, d.getField(donor_field)).otherwise(F.col(f"c.{own}"))

    return joined.select(
        F.col("c.sample_id").alias("sample_id"),
        F.col("c.source").alias("source"),
        F.col("c.line_no").alias("line_no"),
        F.col("c.chrom").alias("chrom"),
        F.col("c.pos").alias("pos"),
        pick("d_ref", "ref").alias("ref"),
        pick("d_alt", "alt").alias("alt"),
        pick("d_format", "format").alias("format"),
        pick("d_sample_value", "sample_value").alias("sample_value"),
        status.alias("depth_status"),
        F.when(repaired, d.getField("d_source")).alias("donor_source"),
        F.when(
            repaired,
            ~(d.getField("d_ref").eqNullSafe(F.col("c.ref")))
            | ~(d.getField("d_alt").eqNullSafe(F.col("c.alt"))),
        )
        .otherwise(F.lit(False))
        .alias("alleles_changed"),
        F.col("c.id").alias("id"),
        F.col("c.qual").alias("qual"),
        F.col("c.filter").alias("filter"),
        F.col("c.info").alias("info"),
        F.col("c.chrom_raw").alias("chrom_raw"),
        F.col("c.fields").getItem(1).alias("pos_raw"),
    )


def depth_summary(repaired: DataFrame) -> DataFrame:
    return repaired.groupBy("sample_id", "depth_status").agg(F.count(F.lit(1)).alias("calls"))


# --------------------------------------------------------------------------- alleles


def split_alleles(records: DataFrame) -> DataFrame:
    """One row per record and ALT allele (``allele_index`` from 1), normalised.

    Alleles ``.`` and ``*`` give no row. REF/ALT are trimmed to their minimal
    comparable form and ``pos`` shifted by the dropped leading bases.
    """
    exploded = records.select(
        "*", F.posexplode(F.split(F.coalesce(F.col("alt"), F.lit(".")), ",")).alias("_i", "_alt")
    ).filter(~F.col("_alt").isin(".", "*"))
    exploded = (
        exploded.withColumn("allele_index", (F.col("_i") + 1).cast("int"))
        .drop("alt", "_i")
        .withColumnRenamed("_alt", "alt")
    )
    return normalise_allele_columns(exploded)


def consensus_alleles(caller_alleles: DataFrame, min_callers: int = 2) -> DataFrame:
    """Alleles reported by at least ``min_callers`` distinct callers."""
    return (
        caller_alleles.groupBy("sample_id", "chrom", "pos", "ref", "alt")
        .agg(F.array_sort(F.collect_set("caller")).alias("callers"))
        .withColumn("n_callers", F.size("callers").cast("int"))
        .filter(F.col("n_callers") >= min_callers)
    )


# --------------------------------------------------------------------------- ordering


def coordinate_rank(df: DataFrame, extra_order: list[str]) -> DataFrame:
    """Rank rows per sample by contig order, then position, then ``extra_order``.

    Ranking goes through ``rank_within``, so a sample with very many calls is
    spread over several range partitions instead of one task.
    """
    keyed = df.withColumn("_null_chrom", F.col("chrom").isNull()).withColumn("_contig", contig_rank("chrom"))
    order = [
        F.col("_null_chrom"),
        F.col("_contig"),
        F.col("chrom"),
        F.col("pos").asc_nulls_last(),
    ] + [F.col(c) for c in extra_order]
    return rank_within(keyed, "sample_id", order).drop("_null_chrom", "_contig")


# --------------------------------------------------------------------------- cohort summaries


def genotype_classes(expanded: DataFrame) -> DataFrame:
    """Per sample: het, hom_alt, multi, hom_ref and missing genotype counts.

    Only GTs of exactly two integer alleles are classified; anything else is
    missing, so the five classes always sum to the record count.
    """
    parts = genotype_alleles("gt")
    a = F.get(parts, 0)
    b = F.get(parts, 1)
    ai = F.expr("try_cast(get(split(regexp_replace(gt, '[|]', '/'), '/'), 0) as int)")
    bi = F.expr("try_cast(get(split(regexp_replace(gt, '[|]', '/'), '/'), 1) as int)")
    two = (F.size(parts) == 2) & a.rlike(r"^[0-9]+$") & b.rlike(r"^[0-9]+$") & ai.isNotNull() & bi.isNotNull()
    two = F.coalesce(two, F.lit(False))
    cls = (
        F.when(~two, "missing")
        .when((ai == 0) & (bi == 0), "hom_ref")
        .when((ai == 0) | (bi == 0), "het")
        .when(ai == bi, "hom_alt")
        .otherwise("multi")
    )
    return expanded.withColumn("gt_class", cls)


def allele_copies(alleles_with_gt: DataFrame) -> DataFrame:
    """Copies of the row's ALT allele (``allele_index``) in the first-sample GT."""
    return alleles_with_gt.withColumn(
        "copies",
        F.size(F.filter(genotype_alleles("gt"), lambda x: x == F.col("allele_index").cast("string"))),
    )


def copies_by_sample(alleles: DataFrame) -> DataFrame:
    """Each sample's largest number of copies of each normalised allele that it names; it can be 0."""
    return alleles.groupBy("chrom", "pos", "ref", "alt", "sample_id").agg(F.max("copies").alias("copies"))


def cohort_frequencies(alleles: DataFrame, cohort_samples: DataFrame) -> DataFrame:
    """Allele count, carriers and frequency per normalised allele across samples.

    Each sample counts once per allele with its largest copy number; samples
    without the allele count as reference through ``an = 2 * cohort size``.
    """
    agg = copies_by_sample(alleles).groupBy("chrom", "pos", "ref", "alt").agg(
        F.sum("copies").cast("bigint").alias("ac"),
        F.count(F.when(F.col("copies") > 0, 1)).cast("bigint").alias("carriers"),
    )
    n_samples = cohort_samples.select(F.count_distinct("sample_id")).scalar()
    out = agg.filter(F.col("ac") > 0)
    return out.select(
        "chrom", "pos", "ref", "alt", "ac", (2 * n_samples).cast("bigint").alias("an"), "carriers"
    ).withColumn("af", F.col("ac") / F.col("an"))


def caller_pair_counts(caller_alleles: DataFrame, samples: DataFrame) -> DataFrame:
    """Shared and private allele counts per sample and caller pair (fb, hc, mp).

    Each allele gets a bit per reporting caller in one aggregation; the pair
    counts are conditional counts over those bits, so no allele set is ever
    joined against another.
    """
    bit = F.when(F.col("caller") == "fb", 1).when(F.col("caller") == "hc", 2).otherwise(4)
    masks = (
        caller_alleles.select("sample_id", "chrom", "pos", "ref", "alt", bit.alias("bit"))
        .distinct()
        .groupBy("sample_id", "chrom", "pos", "ref", "alt")
        .agg(F.sum("bit").alias("mask"))
    )
    pairs = [("fb", "hc", 1, 2), ("fb", "mp", 1, 4), ("hc", "mp", 2, 4)]
    aggs = []
    for a, b, ba, bb in pairs:
        has_a = F.col("mask").bitwiseAND(ba) != 0
        has_b = F.col("mask").bitwiseAND(bb) != 0
        aggs += [
            F.count(F.when(has_a & has_b, 1)).alias(f"{a}_{b}_both"),
            F.count(F.when(has_a & ~has_b, 1)).alias(f"{a}_{b}_a"),
            F.count(F.when(~has_a & has_b, 1)).alias(f"{a}_{b}_b"),
        ]
    per = masks.groupBy("sample_id").agg(*aggs)
    joined = samples.join(per, "sample_id", "left")
    structs = [
        F.struct(
            F.lit(a).alias("caller_a"),
            F.lit(b).alias("caller_b"),
            F.coalesce(F.col(f"{a}_{b}_both"), F.lit(0)).cast("bigint").alias("both"),
            F.coalesce(F.col(f"{a}_{b}_a"), F.lit(0)).cast("bigint").alias("only_a"),
            F.coalesce(F.col(f"{a}_{b}_b"), F.lit(0)).cast("bigint").alias("only_b"),
        )
        for a, b, _, _ in pairs
    ]
    out = joined.select("sample_id", F.explode(F.array(*structs)).alias("p")).select("sample_id", "p.*")
    total = F.col("both") + F.col("only_a") + F.col("only_b")
    return out.withColumn("jaccard", F.when(total > 0, F.col("both") / total))


def distinct_per_chrom(alleles: DataFrame) -> DataFrame:
    """Distinct (pos, ref, alt) per chrom.

    Alleles are first made distinct over all four columns, which spreads a large
    chrom over many tasks; the count is then exact at every size.
    """
    once = alleles.select("chrom", "pos", "ref", "alt").distinct()
    return once.groupBy("chrom").agg(F.count(F.lit(1)).cast("double").alias("distinct_alleles"))
