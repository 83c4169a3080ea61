"""Removal of long byte strings that an earlier document has, by interval expansion on a Burrows-Wheeler order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.llm.common import release_memory
from exomelake.llm.repeats import REPEATED, SPANS, RepeatSearch, asked, deal_spans
from exomelake.llm.sequences import dealt, flat
from exomelake.sources.tables import read_table

STRETCHES = "bucket long, doc array<long>, copy array<long>, start array<int>, size array<int>, text binary"


def repeated_windows(text: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose ``window`` bytes occur twice or more within stretches, and the interval of each.

    Starts with the suffixes in the order of their first bytes. An interval holds
    those with the same prefix. In each step all intervals grow by the byte before
    them, which is the Burrows-Wheeler transform read in suffix order: a stable
    sort by that byte gives the order, and the intervals, of prefixes one byte
    longer. Intervals of one suffix can't grow into a repeat and end; the others
    end at ``window`` bytes.
    """
    release_memory()
    ends = np.cumsum(sizes).astype(np.int32)
    begin = np.repeat(ends - sizes.astype(np.int32), sizes)
    room = np.repeat(ends, sizes)
    room -= np.arange(len(text), dtype=np.int32)
    length = min(8, window)
    at = np.flatnonzero(room >= length).astype(np.int32)
    key = np.zeros(len(at), np.uint64)
    for i in range(length):
        key <<= np.uint64(8)
        key |= text[at + i]
    order = np.argsort(key, kind="stable")
    at, key, new = at[order], key[order], np.ones(len(at), bool)
    new[1:] = key[1:] != key[:-1]
    del room, key, order
    while True:
        alone = new & np.append(new[1:], True)
        interval = np.cumsum(new, dtype=np.int32)[~alone]
        at = at[~alone]
        if length == window or not len(at):
            return at, interval
        inside = at > begin[at]
        at, interval = at[inside] - 1, interval[inside]
        before = text[at]
        order = np.argsort(before, kind="stable")
        at, interval, before = at[order], interval[order], before[order]
        new = np.ones(len(at), bool)
        new[1:] = (interval[1:] != interval[:-1]) | (before[1:] != before[:-1])
        length += 1


def remove_substrings(docs: DataFrame, window: int = 50, gram: int = 16) -> DataFrame:
    """``docs`` with the bytes left of each text, after removing what an earlier document has too.

    A byte goes if it lies in ``window`` consecutive bytes that also start in a
    document with a smaller id. Stretches of text that may share such a string are
    brought together by a gram of it, each from its first document only, and are
    searched there. Instead of ``text``, the result has ``kept`` (bytes, which
    may end within a character), ``n_symbols``, ``n_removed`` and ``n_runs``. A
    null text counts as empty. Rows with the same id never repeat each other;
    rows without one come after all others.
    """
    search = RepeatSearch(docs, False, window, gram)
    spans, parts = search.spans(), search.parts

    def stretches(texts: pa.Table, found: pa.Table) -> pa.Table:
        out, held = [(np.empty(0, np.int64),) * 5], []
        for doc, copy, text, start, stop, node in asked(texts, found):
            open_ = np.flatnonzero(node != REPEATED)
            if len(open_):
                out.append((node[open_] % parts, np.full(len(open_), doc), np.full(len(open_), copy), start[open_], (stop - start)[open_]))
                held += [text[a:b] for a, b in zip(start[open_].tolist(), stop[open_].tolist(), strict=True)]
        bucket, doc, copy, start, size = map(np.concatenate, zip(*out, strict=True))
        made = dealt("bucket", bucket, {"doc": doc, "copy": copy, "start": start.astype(np.int32), "size": size.astype(np.int32)})
        order, ends = np.argsort(bucket, kind="stable").tolist(), np.cumsum([len(x) for x in made["doc"]]).tolist()
        joined = [b"".join([held[i] for i in order[a:b]]) for a, b in zip([0, *ends], ends, strict=False)]
        return pa.Table.from_batches([pa.RecordBatch.from_arrays([*made.columns, pa.array(joined, pa.binary())], [*made.schema.names, "text"])])

    def search_stretches(table: pa.Table) -> pa.Table:
        doc, copy, start, size = (flat(table, c) for c in ("doc", "copy", "start", "size"))
        at, interval = repeated_windows(np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8), size, window)
        ends = np.cumsum(size)
        stretch = np.searchsorted(ends, at, side="right")
        owner = doc[stretch]
        begins = np.flatnonzero(np.diff(interval, prepend=-1))
        first = np.repeat(np.minimum.reduceat(owner, begins), np.diff(begins, append=len(at))) if len(at) else owner
        at = np.sort(at[owner > first])
        stretch = np.searchsorted(ends, at, side="right")
        # Neighbouring windows of one stretch become one span.
        new = (np.diff(at, prepend=-2) != 1) | (np.diff(stretch, prepend=-1) != 0)
        last = np.append(new[1:], True)[: len(at)]
        offset = start[stretch] + at - (ends - size)[stretch]
        own = stretch[new]
        made = {"doc": doc[own], "copy": copy[own], "start": offset[new].astype(np.int32), "stop": (offset[last] + window).astype(np.int32)}
        return deal_spans(made | {"node": np.full(len(own), REPEATED)}, parts)

    return search.cut(spans.union(search.read(spans, stretches, STRETCHES).groupBy("bucket").applyInArrow(search_stretches, SPANS)))


def substring_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes after removing strings of 50 that an earlier document has."""
    cut = remove_substrings(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", F.col("n_runs").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
