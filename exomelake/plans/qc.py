"""Call-set quality checks over the cohort's consensus calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.functions.columns import clean_sample_id, sample_of_file
from exomelake.operators import alignments as aln
from exomelake.operators import calling as cl
from exomelake.operators import calls as ops
from exomelake.sources import vcf
from exomelake.sources.tables import Cohort

# Base changes A<->G and C<->T are transitions; all other SNV changes are transversions.
TRANSITIONS = ("AG", "GA", "CT", "TC")
FEMALE_MIN_X_HET = 0.2
SWAP_MIN_DEPTH = 10
SWAP_MIN_SITES = 20
SWAP_MIN_ALLELE_SHARE = 0.5
READ_MIN_MAPQ = 30


def ti_tv_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Transitions, transversions and their ratio per sample over SNV consensus alleles.

    Alleles are the normalised consensus alleles carried in the sample's GT;
    each distinct (chrom, pos, ref, alt) counts once per sample. A ratio far
    from the usual exome range flags a call set for review.
    """
    recs = ops.expand_genotypes(vcf.consensus_records(Cohort(spark, root).vcf_lines))
    alleles = ops.allele_copies(ops.split_alleles(recs)).filter(
        (F.col("copies") > 0) & (F.length("ref") == 1) & (F.length("alt") == 1)
    )
    change = F.concat(F.upper("ref"), F.upper("alt"))
    snv = alleles.select("sample_id", "chrom", "pos", "ref", "alt", change.isin(*TRANSITIONS).alias("ti")).distinct()
    per = snv.groupBy("sample_id").agg(
        F.count(F.when(F.col("ti"), 1)).alias("transitions"),
        F.count(F.when(~F.col("ti"), 1)).alias("transversions"),
    )
    return per.withColumn(
        "ti_tv", F.when(F.col("transversions") > 0, F.col("transitions") / F.col("transversions"))
    )


def sex_check(spark: SparkSession, root: str, female_min_het: float = FEMALE_MIN_X_HET) -> DataFrame:
    """Sex inferred from X heterozygosity of consensus calls against the registry.

    Among a sample's X-chromosome calls with a two-allele GT, the share of
    heterozygous calls is high for two X copies and near zero for one.
    ``mismatch`` is true when the registry records the other sex.
    """
    c = Cohort(spark, root)
    recs = ops.genotype_classes(ops.expand_genotypes(vcf.consensus_records(c.vcf_lines)))
    x = recs.filter((F.col("chrom") == "X") & (F.col("gt_class") != "missing"))
    per = x.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("x_calls"),
        F.count(F.when(F.col("gt_class").isin("het", "multi"), 1)).alias("x_het"),
    )
    registry = (
        c.individuals.select(clean_sample_id("boid").alias("sample_id"), "sex")
        .filter(F.col("sample_id").isNotNull() & F.col("sex").isNotNull())
        .groupBy("sample_id")
        .agg(F.array_sort(F.collect_set("sex")).alias("registered_sex"))
    )
    rate = F.col("x_het") / F.col("x_calls")
    inferred = F.when(rate >= female_min_het, "F").otherwise("M")
    out = per.withColumn("x_het_rate", rate).withColumn("inferred_sex", inferred).join(registry, "sample_id", "left")
    return out.withColumn(
        "mismatch",
        F.when(F.col("registered_sex").isNull(), F.lit(None).cast("boolean")).otherwise(
            ~F.array_contains("registered_sex", F.col("inferred_sex"))
        ),
    ).select("sample_id", "x_calls", "x_het", "x_het_rate", "inferred_sex", "registered_sex", "mismatch")


def sample_swap_check(
    spark: SparkSession,
    root: str,
    min_depth: int = SWAP_MIN_DEPTH,
    min_sites: int = SWAP_MIN_SITES,
    min_share: float = SWAP_MIN_ALLELE_SHARE,
) -> DataFrame:
    """Does a sample's call file agree with its own reads? A disagreeing pair suggests swapped files.

    Sites are the sample's SNV consensus alleles carried in its GT, at
    positions its filtered reads cover at least ``min_depth`` times. Per
    sample with both a consensus file and alignments: ``sites`` compared,
    ``genotype_matches`` where the reads give the same number of ALT copies,
    ``allele_matches`` where the reads see the ALT at all, and the two
    shares. ``flagged`` is true when at least ``min_sites`` sites were
    compared and the reads see fewer than ``min_share`` of the alleles.
    """
    c = Cohort(spark, root)
    recs = ops.expand_genotypes(vcf.consensus_records(c.vcf_lines))
    alleles = ops.allele_copies(ops.split_alleles(recs)).filter(
        (F.col("copies") > 0) & (F.length("ref") == 1) & (F.length("alt") == 1)
    )
    sites = alleles.groupBy("sample_id", "chrom", "pos", "ref", "alt").agg(F.max("copies").alias("copies"))
    piles = cl.pileup_at(aln.filter_reads(c.alignments, READ_MIN_MAPQ, distinct=False), sites)
    compared = cl.read_genotypes_at(sites, piles, c.genome_tiles, min_depth)
    per = compared.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count(F.when(F.col("read_copies") == F.col("copies"), 1)).alias("genotype_matches"),
        F.count(F.when(F.col("read_copies") > 0, 1)).alias("allele_matches"),
    )
    with_calls = c.vcf_lines.filter(F.col("source").endswith(vcf.CONSENSUS_SUFFIX)).select(
        sample_of_file("source").alias("sample_id")
    )
    samples = with_calls.distinct().join(c.alignments.select("sample_id").distinct(), "sample_id")
    out = samples.join(per, "sample_id", "left").select(
        "sample_id",
        F.coalesce(F.col("sites"), F.lit(0)).cast("bigint").alias("sites"),
        F.coalesce(F.col("genotype_matches"), F.lit(0)).cast("bigint").alias("genotype_matches"),
        F.coalesce(F.col("allele_matches"), F.lit(0)).cast("bigint").alias("allele_matches"),
    )
    n = F.col("sites")
    return out.select(
        "*",
        F.when(n > 0, F.col("genotype_matches") / n).alias("genotype_concordance"),
        F.when(n > 0, F.col("allele_matches") / n).alias("allele_share"),
        ((n >= min_sites) & (F.col("allele_matches") < F.lit(min_share) * n)).alias("flagged"),
    )
