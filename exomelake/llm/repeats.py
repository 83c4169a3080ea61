"""Passages that an earlier document already has, found without comparing documents in pairs.

Every window of a fixed number of symbols has a node: its gram with the smallest
hash. Windows side by side that share a node form a path. A passage gives the same
nodes and paths wherever it stands, so documents meet at nodes:

- All windows of a path that an earlier document has too are repeated.
- Where a node has one path only, nothing else is to be found.
- Where paths branch, one document for each path sends that stretch of its text,
  and the windows themselves are compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exomelake.llm.common import release_memory
from exomelake.llm.sequences import SpanHashes, byte_codes, dealt, flat, slices, word_spans
from exomelake.session import ship_package, work_dir

PATHS = (
    "bucket long, node array<long>, path array<long>, doc array<long>, copy array<long>, start array<int>, size array<int>, "
    "gone_doc array<long>, gone_copy array<long>, gone_start array<int>, gone_stop array<int>"
)
SPANS = "part long, doc array<long>, copy array<long>, start array<int>, stop array<int>, node array<long>"
#: Columns that a result has instead of the text; columns of the same names go.
MADE = ("kept", "n_symbols", "n_removed", "n_runs")
#: Windows in a path at most, and paths that a task sums up before it sends them.
LONGEST, HELD = 64, 1 << 20
#: In how many turns it sends them.
TURNS = 16
#: Stands for the node of a span that needs no further look.
REPEATED = -1
#: About how much text is put together in one group.
GROUP_BYTES = 1 << 21


def symbols(texts: list[bytes], words: bool) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all symbols of the texts, words or bytes, and for each the number of its text."""
    joined = np.frombuffer(b"".join(t + b" " for t in texts) if words else b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) + words for t in texts])
    if not words:
        return byte_codes(joined), np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    start, stop = word_spans(joined)
    return SpanHashes(byte_codes(joined))(start, stop), np.searchsorted(ends, start, side="right")


def paths(codes: np.ndarray, owner: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """(node, path, first window, number of windows) for each path of windows within one text."""
    n = len(codes)
    if n < window:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    spans = SpanHashes(codes)
    least, reach = spans(slice(0, n - gram + 1), slice(gram, n + 1)), 1
    width = window - gram + 1
    while reach * 2 <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    least = np.minimum(least[: n - window + 1], least[width - reach : width - reach + n - window + 1])
    whole = owner[: n - window + 1] == owner[window - 1 :]
    edge = np.flatnonzero((least[1:] != least[:-1]) | (whole[1:] != whole[:-1])) + 1
    start = np.append(0, edge)
    size = np.diff(np.append(start, len(least)))
    start, size = start[whole[start]], size[whole[start]]
    if len(size) and size.max() > LONGEST:
        cuts = -(-size // LONGEST)
        piece = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        start, size = np.repeat(start, cuts) + piece * LONGEST, np.minimum(LONGEST, np.repeat(size, cuts) - piece * LONGEST)
    path = spans(start, start + (size - 1 + window))
    return (least[start] >> np.uint64(1)).astype(np.int64), (path >> np.uint64(1)).astype(np.int64), start, size


def find_paths(batches: Iterator[pa.RecordBatch], words: bool, window: int, gram: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The paths of all texts, dealt by node.

    Of the documents that share a path within one task, only the first goes on; for
    all others it is repeated in any case. So a passage in many documents
    sends few rows.
    """
    held: list[tuple[np.ndarray, ...]] = []

    def send() -> Iterator[pa.RecordBatch]:
        # One range of parts after the other, so that only a small share of the paths is sorted and copied at once.
        for turn in range(TURNS):
            node, path, doc, copy, start, size = map(np.concatenate, zip(*([c[h[0] == turn] for c in h[1:]] for h in held), strict=True))
            if not len(node):
                continue
            order = np.argsort(path, kind="stable")
            begins = np.flatnonzero(np.diff(path[order], prepend=-1))
            first = np.empty_like(doc)
            first[order] = np.repeat(np.minimum.reduceat(doc[order], begins), np.diff(begins, append=len(order)))
            kept = doc == first
            gone = {"gone_doc": doc[~kept], "gone_copy": copy[~kept], "gone_start": start[~kept], "gone_stop": (start + size + window - 1)[~kept]}
            sent = {"node": node[kept], "path": path[kept], "doc": doc[kept], "copy": copy[kept], "start": start[kept], "size": size[kept]}
            one = dealt("bucket", sent["node"] % parts, sent)
            share = one.num_rows * np.arange(len(gone["gone_doc"])) // max(1, len(gone["gone_doc"]))
            ends = np.searchsorted(share, np.arange(one.num_rows + 1)).astype(np.int32)
            more = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in gone.values()]
            yield pa.RecordBatch.from_arrays([*one.columns, *more], [*one.schema.names, *gone])
        held.clear()

    for batch in batches:
        docs, copies = batch["doc"].to_numpy(), batch["copy"].to_numpy()
        for first, some in slices(batch["text"]):
            codes, owner = symbols(some, words)
            node, path, start, size = paths(codes, owner, window, gram)
            own = owner[start] if len(start) else start
            offset = (start - np.searchsorted(owner, own)).astype(np.int32)
            turn = (node % parts * TURNS // parts).astype(np.int8)
            held.append((turn, node, path, docs[first + own], copies[first + own], offset, size.astype(np.int32)))
            if sum(len(h[0]) for h in held) >= HELD:
                yield from send()
    if any(len(h[0]) for h in held):
        yield from send()
    held.clear()
    release_memory()


def meet(table: pa.Table, window: int, parts: int) -> pa.Table:
    """Spans that are repeated, and spans whose windows must be compared, of all paths at some nodes."""
    node, path, doc, copy, start, size = (flat(table, c) for c in ("node", "path", "doc", "copy", "start", "size"))
    order = np.lexsort((path, node))
    node, path, doc, copy, start, size = (c[order] for c in (node, path, doc, copy, start, size))
    new_node = np.diff(node, prepend=-1) != 0
    new_path = new_node | (np.diff(path, prepend=-1) != 0)
    nodes, all_paths = np.flatnonzero(new_node), np.flatnonzero(new_path)
    of_node, of_path = np.cumsum(new_node) - 1, np.cumsum(new_path) - 1
    gone = doc > np.minimum.reduceat(doc, all_paths)[of_path]
    shared = np.minimum.reduceat(doc, nodes) < np.maximum.reduceat(doc, nodes)
    branches = np.bincount(of_node, new_path) > 1
    taken = gone | (shared & branches)[of_node]
    stop = start + size + window - 1
    made = {
        "doc": np.append(doc[taken], flat(table, "gone_doc")),
        "copy": np.append(copy[taken], flat(table, "gone_copy")),
        "start": np.append(start[taken], flat(table, "gone_start")),
        "stop": np.append(stop[taken], flat(table, "gone_stop")),
    }
    made["node"] = np.full(len(made["doc"]), REPEATED)
    made["node"][: taken.sum()] = np.where(gone, REPEATED, node)[taken]
    return deal_spans(made, parts)


def deal_spans(spans: dict[str, np.ndarray], parts: int) -> pa.Table:
    """Spans, dealt to the parts in which their texts are."""
    return pa.Table.from_batches([dealt("part", (spans["doc"] ^ spans["copy"]) % parts, spans)])


def asked(texts: pa.Table, spans: pa.Table) -> Iterator[tuple[int, int, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """(document, copy, text, starts, stops, nodes) for each row of ``texts``; the text is empty where nothing is asked."""
    doc, copy, start, stop, node = (flat(spans, c) for c in ("doc", "copy", "start", "stop", "node"))
    order = np.argsort(doc, kind="stable")
    doc, copy, start, stop, node = doc[order], copy[order], start[order], stop[order], node[order]
    ids, copies = texts["doc"].to_numpy(), texts["copy"].to_numpy()
    lo, hi = np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")
    column = texts["text"]
    for i, (a, b) in enumerate(zip(lo.tolist(), hi.tolist(), strict=True)):
        own = np.flatnonzero(copy[a:b] == copies[i]) + a
        yield int(ids[i]), int(copies[i]), column[i].as_py() if len(own) else b"", start[own], stop[own], node[own]


class RepeatSearch:
    """One search over ``docs``: its parameters, and the parts into which texts and nodes are dealt."""

    def __init__(self, docs: DataFrame, words: bool, window: int, gram: int):
        ship_package(docs.sparkSession)
        self.words, self.window, self.gram = words, window, gram
        size, rows, ids = docs.select(F.sum(F.octet_length("text")), F.count("*"), F.count_distinct("doc_id")).first()
        size = size or 0
        # Odd and without small factors, so that regular ids spread evenly.
        self.parts = next(n for n in range(max(61, size // GROUP_BYTES), 1 << 40) if all(n % f for f in (2, 3, 5, 7, 11, 13)))
        doc, text = F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1)), F.coalesce(F.col("text"), F.lit("")).cast("binary")
        # Rows without an id come after all others, and so never repeat each other. Where rows share an
        # id, their texts tell them apart; else nothing needs to, and the same number everywhere takes no room.
        copy = F.lit(0).cast("long") if ids == rows else F.xxhash64("text")
        rest = [c for c in docs.columns if c not in ("text", *MADE)]
        part = F.pmod(doc.bitwiseXOR(copy), F.lit(self.parts))
        self.docs = docs.select(doc.alias("doc"), copy.alias("copy"), text.alias("text"), F.struct(*rest).alias("row"), part.alias("part"))

    def spans(self) -> DataFrame:
        """What the nodes show: stored, since both of the next steps read it."""
        words, window, gram, parts = self.words, self.window, self.gram, self.parts

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return find_paths(batches, words, window, gram, parts)

        def at_nodes(table: pa.Table) -> pa.Table:
            return meet(table, window, parts)

        found = self.docs.select("doc", "copy", "text").mapInArrow(find, PATHS).groupBy("bucket").applyInArrow(at_nodes, SPANS)
        stored = f"{work_dir(self.docs.sparkSession, 'repeats')}/{uuid.uuid4().hex}"
        found.write.parquet(stored)
        return self.docs.sparkSession.read.parquet(stored)

    def read(self, spans: DataFrame, function, schema: str | StructType, columns: tuple[str, ...] = ("doc", "copy", "text")) -> DataFrame:
        """``function(texts, spans)`` for each part: source coordinates meet the texts they point into."""
        return self.docs.select(*columns, "part").groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(function, schema)

    def cut(self, spans: DataFrame) -> DataFrame:
        """All rows, with ``kept``: the text's bytes or words outside ``spans``, and counts of symbols and removed runs."""
        words = self.words
        schema = StructType([self.docs.schema["row"], *StructType.fromDDL("kept binary, n_symbols long, n_removed long, n_runs long")])

        def keep(texts: pa.Table, found: pa.Table) -> pa.Table:
            rows = []
            for i, (*_, start, stop, node) in enumerate(asked(texts, found)):
                start, stop = start[node == REPEATED], stop[node == REPEATED]
                text = texts["text"][i].as_py()
                at = np.stack(word_spans(np.frombuffer(text, np.uint8)), 1) if words else None
                size = len(at) if words else len(text)
                if not len(start) and not words:
                    rows.append((text, size, 0, 0))
                    continue
                change = np.bincount(start, minlength=size + 1)[: size + 1] - np.bincount(stop, minlength=size + 1)[: size + 1]
                gone = np.cumsum(change)[:size] > 0
                if words:
                    kept = b" ".join([text[a:b] for a, b in at[~gone].tolist()])
                else:
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((kept, size, int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            made = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 4, kinds, strict=True)]
            return pa.Table.from_arrays([texts["row"], *made], ["row", *MADE])

        return self.read(spans, keep, schema, ("doc", "copy", "text", "row")).select("row.*", *MADE)
