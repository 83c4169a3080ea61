"""Column expressions shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions stay inside whole-stage code generation and no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two primary-store roots and the archive root, as the stores are laid out.
PRIMARY_ROOTS = ("/data/wes_a", "/data/wes_b")
ARCHIVE_ROOT = "/Exome Archive"
ALL_ROOTS = PRIMARY_ROOTS + (ARCHIVE_ROOT,)

# The six capture panels a coverage report covers, in report order.
PANELS = ("ccds", "ensembl", "agilent", "agilent_v5", "agilent_v4", "hgmd")

SAMPLE_ID_PATTERN = "^BO[0-9]{7}$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: str | Column) -> Column:
    """Drop one trailing carriage return, as left by CRLF text files."""
    return F.regexp_replace(col_(c), "\r$", "")


def norm_chrom(c: str | Column) -> Column:
    """Contig name without a leading ``chr``; mitochondria as ``MT``."""
    bare = F.regexp_replace(col_(c), "^chr", "")
    return F.when(bare == "M", F.lit("MT")).otherwise(bare)


def contig_rank(c: str | Column) -> Column:
    """Sort rank of a normalised contig: 1-22, X, Y, MT, then any other name.

    Names outside the main contigs share rank 26 and are further ordered by
    the name itself (byte order), so sort by ``(contig_rank, chrom)``.
    """
    c = col_(c)
    autosomes = [str(i) for i in range(1, 23)]
    return (
        F.when(c.isin(autosomes), c.cast("int"))
        .when(c == "X", F.lit(23))
        .when(c == "Y", F.lit(24))
        .when(c == "MT", F.lit(25))
        .otherwise(F.lit(26))
    )


def file_name(path: str | Column) -> Column:
    return F.substring_index(col_(path), "/", -1)


def parent_dir(path: str | Column) -> Column:
    return F.regexp_extract(col_(path), r"^(.*)/[^/]*$", 1)


def sample_of_file(path: str | Column) -> Column:
    """The file name up to its first dot (``BO1600701.extract_consensus.vcf``)."""
    return F.substring_index(file_name(path), ".", 1)


def normalise_sample_id(boid: str | Column) -> Column:
    """Registry IDs trimmed and upper-cased; null unless ``BO`` + seven digits."""
    s = F.upper(F.trim(col_(boid)))
    return F.when(s.rlike(SAMPLE_ID_PATTERN), s)


def clean_sample_id(boid: str | Column) -> Column:
    """Registry IDs trimmed and upper-cased, without validation."""
    return F.upper(F.trim(col_(boid)))


def sample_in_path(path: str | Column) -> Column:
    """The ``BO`` + seven digit path part directly followed by ``/wes``."""
    s = F.regexp_extract(col_(path), r"(?:^|/)(BO[0-9]{7})/wes(?:/|$)", 1)
    return F.when(s != "", s)


def store_root(path: str | Column) -> Column:
    p = col_(path)
    expr = None
    for root in ALL_ROOTS:
        cond = (p == root) | p.startswith(root + "/")
        expr = F.when(cond, F.lit(root)) if expr is None else expr.when(cond, F.lit(root))
    return expr


def below_root(path: str | Column) -> Column:
    """The path with its store root and the following slash removed."""
    p = col_(path)
    root = store_root(p)
    return F.when(root.isNotNull(), p.substr(F.length(root) + 2, F.lit(1 << 30)))


def has_key(keys_str: str | Column, keys: tuple[str, ...], sep: str = ":") -> Column:
    """True when the separated key list holds any of ``keys`` as a whole key."""
    parts = F.split(col_(keys_str), sep if sep != "|" else r"\|")
    return F.coalesce(F.arrays_overlap(parts, F.array(*[F.lit(k) for k in keys])), F.lit(False))


def int_or_null(c: str | Column) -> Column:
    """Decimal integer text as a long; anything else (``.``, empty, junk) null."""
    c = col_(c)
    return F.when(c.rlike(r"^[+-]?[0-9]{1,18}$"), c.cast("bigint"))


def reverse_complement(seq: str | Column) -> Column:
    """Reverse strand of a base string; A-T and C-G swap, other letters stay."""
    return F.reverse(F.translate(col_(seq), "ACGTacgt", "TGCAtgca"))
