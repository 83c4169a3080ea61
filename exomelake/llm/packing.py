"""Packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.llm.common import keep_one, map_columns, tokenizer_spec
from exomelake.session import work_dir
from exomelake.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"
#: The pre-tokenisation pattern of byte-level BPE vocabularies with 50,257 entries.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _encoder(spec: str):
    """``text -> uint32 ids`` for a byte-level BPE given as tokenizer JSON.

    tiktoken encodes several times faster and gives the same ids, as these
    vocabularies number their tokens in merge order. Two kinds of texts go to the
    tokenizers library: those that hold a special token's own spelling, which it
    recognises, and those with more white space in a row than tiktoken's pattern can match.
    """
    import tiktoken
    from tokenizers import Tokenizer

    # Byte-level vocabularies write each byte as a printable character.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)
    }
    parsed = json.loads(spec)
    special = [t["content"] for t in parsed["added_tokens"]]
    ranks = {bytes(byte_of[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    whole = Tokenizer.from_str(spec)
    whole.no_truncation()
    whole.no_padding()

    def encode(text: str) -> np.ndarray:
        if not any(t in text for t in special):
            try:
                return fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                pass
        return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def _cut(doc_id: pa.Array, text: pa.Array, spec, capacity: int, end_id: int) -> dict:
    encode = keep_one(("encoder", spec.value), lambda: _encoder(spec.value))
    rows: list[tuple] = []
    for doc, body in zip(doc_id.to_pylist(), text.to_pylist(), strict=True):
        ids = np.append(encode(body or ""), np.uint32(end_id)).astype("<u4", copy=False)
        start, piece = 0, 0
        length = (len(ids) - 1) % capacity + 1
        while start < len(ids):
            rows.append((doc, piece, start, length, zlib.crc32(ids[start : start + length])))
            start, piece, length = start + length, piece + 1, capacity
    return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows, strict=True) if rows else [[]] * 5, strict=True))


def token_pieces(docs: DataFrame, spec, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's ids, closed by ``end_id``, as pieces of at most ``capacity`` tokens.

    Only longer documents are cut; their first piece takes the remainder, so
    that all others are full. A null or empty text is one piece of one token;
    a text may be of any length.
    """
    return map_columns(docs, ["doc_id", "text"], partial(_cut, spec=spec, capacity=capacity, end_id=end_id), PIECES)


def pack_sizes(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item positions, each within ``capacity``, as few as the search finds.

    Starts from best fit by falling size. Then the emptiest bin gives tokens to
    other underfull bins, by whichever of three steps passes on most: moving a
    document, exchanging one for one, or two for one. Each step goes from an
    emptier to a fuller bin and so raises the sum of squared fills, which ends
    the search. A bin that becomes empty goes.
    """
    bins: list[list[int]] = []
    gaps: list[tuple[int, int]] = []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(gaps, (size, -1))
        if at < len(gaps):
            gap, b = gaps.pop(at)
        else:
            gap, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        if gap > size:
            insort(gaps, (gap - size, b))
    fewest = -(-int(sizes.sum()) // capacity)
    gap = np.zeros(len(bins), np.int64)
    for g, b in gaps:
        gap[b] = g
    home = np.empty(len(sizes), np.int64)
    for b, items in enumerate(bins):
        home[items] = b
    left, stuck = len(bins), np.zeros(len(bins), bool)
    while left > fewest:
        loose = np.flatnonzero((gap > 0) & (gap < capacity) & ~stuck)
        if len(loose) < 2:
            break
        giver = int(loose[np.argmax(gap[loose])])
        own = bins[giver]
        others = np.flatnonzero((gap[home] > 0) & (home != giver))
        room = gap[home[others]]
        singles = np.array([[i, -1] for i in own])
        pairs = np.array([[i, j] for n, i in enumerate(own) for j in own[:n]]).reshape(-1, 2)
        best = (0, None, None)
        for offer in (singles, pairs):
            if not len(offer):
                continue
            given = sizes[offer[:, 0]] + np.where(offer[:, 1] < 0, 0, sizes[offer[:, 1]])
            if offer is singles:
                free = np.where((gap < capacity) & (np.arange(len(gap)) != giver), gap, 0)
                fits = given <= free.max()
                if fits.any():
                    one = int(np.argmax(np.where(fits, given, 0)))
                    to = int(np.argmin(np.where(free >= given[one], free, capacity + 1)))
                    best = max(best, (int(given[one]), ([int(offer[one, 0])], None), to), key=lambda x: x[0])
            # What passes to the other bin is the difference of the two sides.
            for lo in range(0, len(offer), 256):
                net = given[lo : lo + 256, None] - sizes[others][None, :]
                net = np.where((net > 0) & (net <= room), net, 0)
                if net.size and net.max() > best[0]:
                    one, two = np.unravel_index(int(np.argmax(net)), net.shape)
                    items = [int(i) for i in offer[lo + one] if i >= 0]
                    best = (int(net[one, two]), (items, int(others[two])), int(home[others[two]]))
        passed, exchange, taker = best
        if not passed:
            stuck[giver] = True
            continue
        items, back = exchange
        for i in items:
            own.remove(i)
            bins[taker].append(i)
            home[i] = taker
        if back is not None:
            bins[taker].remove(back)
            own.append(back)
            home[back] = giver
        gap[giver] += passed
        gap[taker] -= passed
        if not own:
            left -= 1
    return [b for b in bins if b]


def pack_pieces(pieces: DataFrame, capacity: int = 2048, share: int = 4096) -> DataFrame:
    """Give every piece a sequence and its place there.

    Pieces are dealt in turn to shares of about ``share`` pieces, each packed by
    one task, so no share grows with the data and a frequent document spreads
    over all. A share leaves at most about one sequence partly empty. The sizes
    are checkpointed first: dealing must give the same shares when a lost task
    runs again, and tokenising happens once.
    """
    work_dir(pieces.sparkSession, "packing")
    kept = pieces.checkpoint()
    shares = max(1, kept.count() // share)
    dealt = kept.withColumn("share", F.pmod(F.monotonically_increasing_id() % (1 << 33) + F.spark_partition_id() * 7919, F.lit(shares)))

    def pack(table: pa.Table) -> pa.Table:
        sizes, first = table["length"].to_numpy(), table["share"][0].as_py() << 32
        sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        for b, items in enumerate(pack_sizes(sizes, capacity)):
            sequence[items] = first + b
            offset[items] = np.cumsum(sizes[items]) - sizes[items]
        table = table.drop_columns(["share"]).append_column("sequence_id", pa.array(sequence))
        return table.append_column("offset", pa.array(offset))

    return dealt.groupBy("share").applyInArrow(pack, PACKED)


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All of ``documents`` in sequences of at most 2048 tokens, one row per piece."""
    spec = tokenizer_spec(spark, "byte_bpe_50k.json", tokenizers)
    return pack_pieces(token_pieces(read_table(spark, folder, "documents"), spec))
