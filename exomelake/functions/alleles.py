"""Allele normalisation as SQL expressions.

Trimming runs in higher-order functions over the allele strings, so it is
vectorised by Spark's code generator rather than looped in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _common_suffix(r: str, a: str) -> str:
    """Length of the shared trailing bases, leaving at least one base each."""
    cap = f"(least(length({r}), length({a})) - 1)"
    return f"""
    case when {cap} >= 1 then aggregate(
        sequence(1, {cap}),
        named_struct('k', 0, 'go', true),
        (acc, i) -> case when acc.go and substring({r}, -i, 1) = substring({a}, -i, 1)
                         then named_struct('k', i, 'go', true)
                         else named_struct('k', acc.k, 'go', false) end,
        acc -> acc.k)
    else 0 end
    """


def _common_prefix(r: str, a: str) -> str:
    """Length of the shared leading bases, leaving at least one base each."""
    cap = f"(least(length({r}), length({a})) - 1)"
    return f"""
    case when {cap} >= 1 then aggregate(
        sequence(1, {cap}),
        named_struct('k', 0, 'go', true),
        (acc, i) -> case when acc.go and substring({r}, i, 1) = substring({a}, i, 1)
                         then named_struct('k', i, 'go', true)
                         else named_struct('k', acc.k, 'go', false) end,
        acc -> acc.k)
    else 0 end
    """


def normalise_allele_columns(
    df: DataFrame, ref: str = "ref", alt: str = "alt", pos: str = "pos"
) -> DataFrame:
    """Trim REF/ALT to a minimal comparable form, in place.

    First the shared trailing bases are dropped while both alleles stay at
    least one base long, then the shared leading bases, moving ``pos`` right by
    one for each. Bases compare case-sensitively.
    """
    df = df.withColumn("_sfx", F.expr(_common_suffix(ref, alt)))
    df = df.withColumn("_r1", F.expr(f"substring({ref}, 1, length({ref}) - _sfx)")).withColumn(
        "_a1", F.expr(f"substring({alt}, 1, length({alt}) - _sfx)")
    )
    df = df.withColumn("_pfx", F.expr(_common_prefix("_r1", "_a1")))
    return (
        df.withColumn(ref, F.expr("substring(_r1, _pfx + 1)"))
        .withColumn(alt, F.expr("substring(_a1, _pfx + 1)"))
        .withColumn(pos, F.col(pos) + F.col("_pfx"))
        .drop("_sfx", "_r1", "_a1", "_pfx")
    )
