"""Decoded alignment records as a typed table.

Alignments arrive decoded, one row per BAM record. Exact repeats (the same
record listed twice) are removed with a full-row ``dropDuplicates``, contig
names are normalised and CIGAR/sequence consistency is checked with column
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exomelake.functions.cigar import cigar_elements, query_length
from exomelake.functions.columns import norm_chrom

ALIGNMENT_COLUMNS = [
    "source",
    "sample_id",
    "qname",
    "flag",
    "rname",
    "pos",
    "mapq",
    "cigar",
    "rnext",
    "pnext",
    "tlen",
    "seq",
    "qual",
    "read_group",
]


def row_fingerprint():
    """A 128-bit fingerprint of a whole alignment record (two independent 64-bit hashes).

    Hashes pass over nulls, so the second one also says which columns are null.
    """
    cols = [F.col(c) for c in ALIGNMENT_COLUMNS]
    nulls = [c.isNull() for c in cols]
    return F.struct(F.xxhash64(*cols).alias("h1"), F.xxhash64(*reversed(cols), *nulls).alias("h2"))


def distinct_records(alignments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct alignment record, optionally projected to ``columns``.

    With ``columns`` the shuffle carries only those columns plus a 128-bit
    fingerprint of the whole record, instead of full reads with sequence and
    qualities; records that differ anywhere keep separate rows.
    """
    if columns is None:
        return alignments.select(*ALIGNMENT_COLUMNS).dropDuplicates()
    keyed = alignments.select(*columns, row_fingerprint().alias("_fp"))
    return keyed.dropDuplicates([*columns, "_fp"]).drop("_fp")


def load_alignments(alignments: DataFrame) -> DataFrame:
    """Typed records with normalised contigs and a ``valid`` flag.

    A record is invalid when SEQ and QUAL differ in length, or when its CIGAR
    consumes a different number of read bases than SEQ holds.
    """
    recs = distinct_records(alignments).withColumn("cig", cigar_elements("cigar"))
    seq_len = F.length("seq")
    qual_ok = seq_len.eqNullSafe(F.length("qual"))
    cigar_ok = F.col("cigar").isNull() | query_length("cig").eqNullSafe(seq_len)
    return recs.select(
        "source",
        "sample_id",
        "qname",
        "flag",
        norm_chrom("rname").alias("chrom"),
        "pos",
        "mapq",
        "cigar",
        norm_chrom(F.when(F.col("rnext") == "=", F.col("rname")).otherwise(F.col("rnext"))).alias(
            "mate_chrom"
        ),
        F.col("pnext").alias("mate_pos"),
        "tlen",
        F.col("seq").alias("bases"),
        F.col("qual").alias("quals"),
        "read_group",
        (qual_ok & cigar_ok).alias("valid"),
    )
