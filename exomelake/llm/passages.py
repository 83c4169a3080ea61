"""Removal of long passages of words that an earlier document has, on a compacted De Bruijn graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.llm.repeats import REPEATED, SPANS, RepeatSearch, asked, deal_spans, symbols
from exomelake.llm.sequences import SpanHashes, dealt, flat
from exomelake.sources.tables import read_table

EDGES = "bucket long, edge array<long>, doc array<long>, copy array<long>, start array<int>"


def remove_passages(docs: DataFrame, window: int = 50, gram: int = 10) -> DataFrame:
    """``docs`` with the words left of each text, after removing what an earlier document has too.

    A word goes if it lies in ``window`` consecutive words that also start in a
    document with a smaller id. Each such run of words is an edge of a De Bruijn
    graph. Edges in a row without a branch are compacted to one path from the start
    and are compared as such; where paths branch, their coordinates are joined
    with the texts, and the single edges decide. Instead of ``text``, the result has
    ``kept`` (the words left, joined by one space, as UTF-8), ``n_symbols``,
    ``n_removed`` and ``n_runs``. Null and empty texts have no words. Rows with the
    same id never repeat each other; rows without one come after all others.
    """
    search = RepeatSearch(docs, True, window, gram)
    spans, parts = search.spans(), search.parts

    def edges(texts: pa.Table, found: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64),) * 4]
        for doc, copy, text, start, stop, node in asked(texts, found):
            open_ = node != REPEATED
            if not open_.any():
                continue
            count = (stop - start)[open_] - window + 1
            at = np.repeat(start[open_] - np.cumsum(count) + count, count) + np.arange(count.sum())
            edge = SpanHashes(symbols([text], True)[0])(at, at + window)
            out.append(((edge >> np.uint64(1)).astype(np.int64), np.full(len(at), doc), np.full(len(at), copy), at))
        edge, doc, copy, at = map(np.concatenate, zip(*out, strict=True))
        columns = {"edge": edge, "doc": doc, "copy": copy, "start": at.astype(np.int32)}
        return pa.Table.from_batches([dealt("bucket", edge % parts, columns)])

    def first_seen(table: pa.Table) -> pa.Table:
        edge, doc, copy, start = (flat(table, c) for c in ("edge", "doc", "copy", "start"))
        order = np.argsort(edge, kind="stable")
        begins = np.flatnonzero(np.diff(edge[order], prepend=-1))
        first = np.repeat(np.minimum.reduceat(doc[order], begins), np.diff(begins, append=len(order)))
        gone = order[doc[order] > first]
        made = {"doc": doc[gone], "copy": copy[gone], "start": start[gone], "stop": start[gone] + window}
        return deal_spans(made | {"node": np.full(len(gone), REPEATED)}, parts)

    single = search.read(spans, edges, EDGES).groupBy("bucket").applyInArrow(first_seen, SPANS)
    return search.cut(spans.union(single))


def passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words after removing runs of 50 that an earlier document has."""
    cut = remove_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_symbols").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
