"""CIGAR string expressions.

A CIGAR is parsed once into an array of ``struct<op, len>`` with
``regexp_extract_all``; lengths, clips and aligned blocks are higher-order
functions over that array, evaluated in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CIGAR_TOKEN = r"([0-9]+)([MIDNSHP=X])"


def cigar_elements(cigar: str = "cigar") -> Column:
    """``array<struct<op string, len int>>`` of a CIGAR (empty when null)."""
    return F.expr(
        f"""zip_with(
              regexp_extract_all(coalesce({cigar}, ''), '{CIGAR_TOKEN}', 2),
              transform(regexp_extract_all(coalesce({cigar}, ''), '{CIGAR_TOKEN}', 1), x -> cast(x as int)),
              (o, l) -> named_struct('op', o, 'len', l))"""
    )


def _sum_ops(elements: str, ops: str) -> str:
    return f"aggregate({elements}, 0, (a, e) -> a + case when e.op in ({ops}) then e.len else 0 end)"


REF_OPS = "'M', 'D', 'N', '=', 'X'"
QUERY_OPS = "'M', 'I', 'S', '=', 'X'"
ALIGNED_OPS = "'M', '=', 'X'"


def reference_length(elements: str = "cig") -> Column:
    """Reference bases a record spans: CIGAR M, D, N, = and X."""
    return F.expr(_sum_ops(elements, REF_OPS))


def query_length(elements: str = "cig") -> Column:
    """Read bases a CIGAR consumes: M, I, S, = and X (H consumes none)."""
    return F.expr(_sum_ops(elements, QUERY_OPS))


def leading_soft_clip(elements: str = "cig") -> Column:
    """Soft clip at the start of the read, after any hard clip."""
    return F.expr(
        f"""coalesce(get(filter(filter({elements}, e -> e.op != 'H'), (e, i) -> i = 0 and e.op = 'S'), 0).len, 0)"""
    )


def trailing_soft_clip(elements: str = "cig") -> Column:
    """Soft clip at the end of the read, before any hard clip."""
    return F.expr(
        f"""coalesce(get(filter(reverse(filter({elements}, e -> e.op != 'H')), (e, i) -> i = 0 and e.op = 'S'), 0).len, 0)"""
    )


def aligned_blocks(elements: str = "cig", pos: str = "pos") -> Column:
    """0-based, half-open reference blocks of the CIGAR's M, = and X operations.

    D and N advance the reference without a block; S, H, I and P advance
    nothing.
    """
    return F.expr(
        f"""transform(
              filter(
                transform({elements}, (e, i) -> named_struct(
                  'op', e.op,
                  'start', {pos} - 1 + aggregate(slice({elements}, 1, i), 0L,
                      (a, x) -> a + case when x.op in ({REF_OPS}) then x.len else 0 end),
                  'len', e.len)),
                b -> b.op in ({ALIGNED_OPS}) and b.len > 0),
              b -> named_struct('start', b.start, 'stop', b.start + b.len))"""
    )


def aligned_bases(elements: str = "cig", pos: str = "pos") -> Column:
    """Aligned reference blocks with their read offsets: ``struct<start, qstart, len>``.

    Read offsets advance over M, I, S, = and X; reference positions over M,
    D, N, = and X, so each M/=/X block maps read bases to reference bases.
    """
    return F.expr(
        f"""filter(
              transform({elements}, (e, i) -> named_struct(
                'op', e.op,
                'start', {pos} - 1 + aggregate(slice({elements}, 1, i), 0L,
                    (a, x) -> a + case when x.op in ({REF_OPS}) then x.len else 0 end),
                'qstart', aggregate(slice({elements}, 1, i), 0,
                    (a, x) -> a + case when x.op in ({QUERY_OPS}) then x.len else 0 end),
                'len', e.len)),
              b -> b.op in ({ALIGNED_OPS}) and b.len > 0)"""
    )
