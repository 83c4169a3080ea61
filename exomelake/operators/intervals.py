"""Interval overlap joins by genomic bins.

Spark has no interval-join strategy, and joining on the contig alone compares
every pair on a chromosome. Both sides are instead exploded to fixed-size bins
(``start div B`` through ``(stop - 1) div B``) and equi-joined on
``(chrom, bin)``; a pair is kept only in the bin that holds the larger of the
two starts, so it appears exactly once without a ``distinct``. Empty
intervals are dropped first because they overlap nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BIN = 10_000


def with_bins(df: DataFrame, start: str, stop: str, bin_size: int = DEFAULT_BIN, name: str = "bin") -> DataFrame:
    """One row per bin an interval ``[start, stop)`` touches (empty ones dropped)."""
    first = F.floor(F.col(start) / bin_size).cast("bigint")
    last = F.floor((F.col(stop) - 1) / bin_size).cast("bigint")
    return df.filter(F.col(stop) > F.col(start)).withColumn(name, F.explode(F.sequence(first, last)))


def overlap_pairs(
    left: DataFrame,
    right: DataFrame,
    left_cols: tuple[str, str, str],
    right_cols: tuple[str, str, str],
    bin_size: int = DEFAULT_BIN,
    extra_keys: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """All (left, right) row pairs on the same chrom whose intervals share a base.

    ``left_cols`` and ``right_cols`` name (chrom, start, stop) on each side;
    the two sides must not share other column names. ``extra_keys`` adds
    equality conditions, such as the sample.
    """
    lc, ls, le = left_cols
    rc, rs, re_ = right_cols
    lb = with_bins(left, ls, le, bin_size, "_lbin")
    rb = with_bins(right, rs, re_, bin_size, "_rbin")
    cond = (
        (lb[lc] == rb[rc])
        & (lb["_lbin"] == rb["_rbin"])
        & (lb[ls] < rb[re_])
        & (rb[rs] < lb[le])
        & (lb["_lbin"] == F.floor(F.greatest(lb[ls], rb[rs]) / bin_size).cast("bigint"))
    )
    for a, b in extra_keys or []:
        cond = cond & (lb[a] == rb[b])
    return lb.join(rb, cond).drop("_lbin", "_rbin")
