"""Groups of documents that share most of their word n-grams, by a vertically partitioned similarity join.

All n-grams have one global order, from rare to frequent. Its first part in each set
gives the candidates: two similar sets share one of their rarest n-grams. A
small parity table of each set gives a lower bound of what two sets differ in, which
rules most other pairs out. For the rest, the order is cut into fragments. Each fragment
counts what is in only one set of a pair, and the sum over all fragments is exact.

Documents with equal sets count as one throughout. Pairs come in two turns, so that no
group of near copies is written out as pairs. First, each set meets the first one of
every group it is in. What this links forms components. Then only pairs from different
components are compared, all of them.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.llm.common import release_memory
from exomelake.llm.repeats import GROUP_BYTES, symbols
from exomelake.llm.sequences import SpanHashes, dealt, flat, lists, mix, slices
from exomelake.session import ship_package, work_dir
from exomelake.sources.tables import read_table

SETS = "doc long, size long, set_key long, rare array<long>, parity binary"
ENTRIES = "bucket long, gram array<long>, set_key array<long>, size array<int>, place array<int>"
PAIRS = "a long, b long, total int"
LIKELY = "a long, b long, total int, doc_a long, doc_b long"
#: Fragments of the n-grams' order, pairs compared at once, and n-grams of all pairs in one block.
FRAGMENTS, STEP, BLOCK = 8, 1 << 15, 1 << 24
#: Rows and columns of the table of marks for document ids.
CHUNKS, MARKS = 64, 1 << 20


def ngram_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as sorted hashes, one text after the other, and their number per text.

    ASCII letters count as lower case. A text of fewer words has them all as its
    only n-gram; one without words has none.
    """
    codes, owner = symbols([t.lower() for t in texts], True)
    count = np.bincount(owner, minlength=len(texts))
    begin = np.cumsum(count) - count
    room = np.repeat(np.cumsum(count), count) - np.arange(len(codes))
    start = np.flatnonzero((room >= words) | (np.arange(len(codes)) == np.repeat(begin, count)))
    gram = SpanHashes(codes)(start, start + np.minimum(words, room[start])) >> np.uint64(1)
    owner = owner[start]
    ends = np.cumsum(np.bincount(owner, minlength=len(texts))).tolist()
    for lo, hi in zip([0, *ends], ends, strict=False):
        gram[lo:hi].sort()
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
    return gram[new].astype(np.int64), np.bincount(owner[new], minlength=len(texts))


def set_keys(gram: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    sums = np.append(np.uint64(0), np.cumsum(mix(gram.astype(np.uint64))))
    ends = np.cumsum(size)
    return (mix(sums[ends] - sums[ends - size] + size.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def parities(gram: np.ndarray, size: np.ndarray) -> list[bytes | None]:
    """For each set a table of bits, at least one for each n-gram, that tells whether an odd number of n-grams falls on it."""
    bits = np.where(size > 0, 1 << np.ceil(np.log2(np.maximum(size, 64))).astype(np.int64), 0)
    ends = np.cumsum(bits)
    at = np.repeat(ends - bits, size) + (gram & np.repeat(bits - 1, size))
    packed = np.packbits(np.bincount(at, minlength=int(bits.sum())).astype(np.uint8) & 1, bitorder="little").tobytes()
    return [packed[(end - n) // 8 : end // 8] or None for end, n in zip(ends.tolist(), bits.tolist(), strict=True)]


def least_difference(a: bytes, b: bytes) -> int:
    """A number of n-grams that are in one of two sets only; there can be more."""
    x, y = (np.frombuffer(p, np.uint64) for p in (a, b))
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def common_grams(docs: DataFrame, words: int, most: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` frequent n-grams, sorted, and the magnitude of how many documents have each.

    Each task counts its own documents and sends what several of them have. The
    counts decide the order in which n-grams are compared, never the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = np.concatenate([np.empty(0, np.int64), *(ngram_sets(some, words)[0] for _, some in slices(batch["text"]))])
            gram.sort()
            # The first of each run of more than three.
            start = np.flatnonzero(gram[3:] == gram[:-3])
            start = start[np.diff(gram[start], prepend=-1) != 0]
            n = np.searchsorted(gram, gram[start], side="right") - start
            yield pa.RecordBatch.from_arrays([pa.array(gram[start]), pa.array(n)], ["gram", "n"])
        release_memory()

    counts = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "gram").limit(most).toArrow()
    gram, n = top["gram"].to_numpy(), top["n"].to_numpy()
    order = np.argsort(gram)
    return gram[order], np.log2(np.maximum(n[order], 1)).astype(np.int64) + 1


def rarest(gram: np.ndarray, size: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each set its first n-grams in the global order, as many as a similar set can't all lack, and their number."""
    rank = np.zeros(len(gram), np.int64)
    if len(common[0]):
        at = np.minimum(np.searchsorted(common[0], gram), len(common[0]) - 1)
        rank = np.where(common[0][at] == gram, common[1][at], 0)
    owner = np.repeat(np.arange(len(size)), size)
    gram = gram[np.argsort(owner * 64 + rank, kind="stable")]
    taken = np.where(size > 0, size - -(-percent * size // 100) + 1, 0)
    return gram[np.arange(len(gram)) - np.repeat(np.cumsum(size) - size, size) < np.repeat(taken, size)], taken


def components(edges: DataFrame) -> DataFrame:
    """(set_key, component): the smallest key that each end of an edge can reach.

    Every turn hangs all neighbours of a set below the smallest of them, first
    the larger ones, then the smaller ones, until nothing changes. Turns grow with the
    logarithm of a component's size, and each is checkpointed.
    """
    work_dir(edges.sparkSession, "components")
    now = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    seen = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        now = small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        state = tuple(now.select(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen:
            return now.groupBy(F.col("u").alias("set_key")).agg(F.min("v").alias("component"))
        seen = state


def fits(size_a: np.ndarray, place_a: np.ndarray, size_b: np.ndarray, place_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets can be similar if an n-gram at these places is the first that they share."""
    shared = np.minimum(size_a - place_a, size_b - place_b)
    return (100 + percent) * shared >= percent * (size_a + size_b)


class SimilarityJoin:
    """One join over ``docs``, for sets with a Jaccard similarity of ``percent`` or more."""

    def __init__(self, docs: DataFrame, words: int, percent: int):
        self.spark = docs.sparkSession
        ship_package(self.spark)
        self.words, self.percent = words, percent
        self.docs = docs.select(F.col("doc_id").alias("doc"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")).where("doc is not null")
        bytes_ = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
        self.parts = max(64, bytes_ // GROUP_BYTES)
        self.folder = f"{work_dir(self.spark, 'ngram_join')}/{uuid.uuid4().hex}"

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def sets(self) -> DataFrame:
        """Size and key of each document's set. Of equal sets in a batch, the first also has its rarest n-grams and parities."""
        words, percent = self.words, self.percent
        common = self.spark.sparkContext.broadcast(common_grams(self.docs, words))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                docs, met = batch["doc"].to_numpy(), set()
                for first, some in slices(batch["text"]):
                    gram, size = ngram_sets(some, words)
                    doc, key = docs[first : first + len(some)], set_keys(gram, size)
                    new = np.array([not (k in met or met.add(k)) for k in key.tolist()], bool) & (size > 0)
                    gram, own = gram[np.repeat(new, size)], np.where(new, size, 0)
                    rare, taken = rarest(gram, own, common.value, percent)
                    made = lists(["rare"], [rare], taken)
                    columns = [pa.array(doc), pa.array(size), pa.array(key), made["rare"], pa.array(parities(gram, own), pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc", "size", "set_key", "rare", "parity"])
            release_memory()

        return self.stored(self.docs.mapInArrow(measure, SETS), "sets")

    def groups(self, sets: DataFrame) -> DataFrame:
        """Rare n-grams that several sets have, with those sets."""
        parts = self.parts

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                size = np.diff(batch["rare"].offsets.to_numpy())
                gram = batch["rare"].flatten().to_numpy()
                each = {
                    "gram": gram,
                    "set_key": np.repeat(batch["set_key"].to_numpy(), size),
                    "size": np.repeat(batch["size"].to_numpy(), size).astype(np.int32),
                    "place": (np.arange(len(gram)) - np.repeat(np.cumsum(size) - size, size)).astype(np.int32),
                }
                if len(gram):
                    yield dealt("bucket", gram % parts, each)

        def meet(table: pa.Table) -> pa.Table:
            columns = {c: flat(table, c) for c in ("gram", "set_key", "size", "place")}
            # An original has fewer n-grams of its own than its altered copies, so it comes first.
            order = np.lexsort((columns["set_key"], columns["place"], columns["gram"]))
            gram, key = columns["gram"][order], columns["set_key"][order]
            once = (np.diff(gram, prepend=-1) != 0) | (np.diff(key, prepend=-1) != 0)
            order, gram = order[once], gram[once]
            near = gram[1:] == gram[:-1]
            order = order[np.append(near, False) | np.append(False, near)]
            return pa.Table.from_batches([dealt("bucket", columns["gram"][order] % parts, {c: v[order] for c, v in columns.items()})])

        return self.stored(sets.where("size(rare) > 0").select("set_key", "size", "rare").mapInArrow(deal, ENTRIES).groupBy("bucket").applyInArrow(meet, ENTRIES), "groups")

    def first_pairs(self, groups: DataFrame) -> DataFrame:
        """Each set with the first one of every group."""
        percent = self.percent

        def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                gram, key, size, place = (batch[c].flatten().to_numpy() for c in ("gram", "set_key", "size", "place"))
                begin = np.flatnonzero(np.diff(gram, prepend=-1))
                lead = np.repeat(begin, np.diff(begin, append=len(gram)))
                ok = (key[lead] != key) & fits(size[lead], place[lead], size, place, percent)
                first, key = key[lead[ok]], key[ok]
                yield unique_pairs(np.minimum(first, key), np.maximum(first, key), (size + size[lead])[ok])

        return groups.mapInArrow(pair, PAIRS).distinct()

    def other_pairs(self, groups: DataFrame, labels: DataFrame) -> DataFrame:
        """All other pairs of a group whose sets aren't in one component yet."""
        percent = self.percent

        def crowds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Groups of three or more, without the first set, which has met all others."""
            for batch in batches:
                columns = {c: batch[c].flatten().to_numpy() for c in ("gram", "set_key", "size", "place")}
                begin = np.flatnonzero(np.diff(columns["gram"], prepend=-1))
                count = np.diff(begin, append=len(columns["gram"]))
                kept = np.repeat(count > 2, count)
                kept[begin] = False
                bucket = np.repeat(batch["bucket"].to_numpy(), np.diff(batch["gram"].offsets.to_numpy()))
                yield pa.RecordBatch.from_pydict({"bucket": bucket[kept], **{c: v[kept] for c, v in columns.items()}})

        def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            gram, key, size, place, label = (table[c].to_numpy() for c in ("gram", "set_key", "size", "place", "component"))
            order = np.lexsort((key, label, gram))
            gram, key, size, place, label = (c[order] for c in (gram, key, size, place, label))
            begin = np.flatnonzero(np.diff(gram, prepend=-1))
            count = np.diff(begin, append=len(gram))
            group = np.repeat(np.arange(len(begin)), count)
            # Within the largest component of a group nothing is left to compare.
            run = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(label, prepend=-1) != 0))
            length = np.diff(run, append=len(gram))
            by_length = np.lexsort((length, group[run]))
            outside = np.ones(len(run), bool)
            outside[by_length[np.cumsum(np.bincount(group[run])) - 1]] = False
            rows = np.flatnonzero(np.repeat(outside, length))
            for some in np.split(rows, np.flatnonzero(np.diff(np.cumsum(count[group[rows]]) // (1 << 20))) + 1):
                n = count[group[some]]
                i = np.repeat(some, n)
                j = np.arange(n.sum()) + np.repeat(begin[group[some]] - np.cumsum(n) + n, n)
                ok = (label[i] != label[j]) & fits(size[i], place[i], size[j], place[j], percent)
                i, j = i[ok], j[ok]
                yield unique_pairs(np.minimum(key[i], key[j]), np.maximum(key[i], key[j]), size[i] + size[j])

        rows = groups.mapInArrow(crowds, "bucket long, gram long, set_key long, size int, place int")
        marked = rows.join(labels, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
        return marked.groupBy("bucket").applyInArrow(pair, PAIRS).distinct()

    def likely(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """``pairs`` without those whose parities differ too much, with a document for each set."""
        percent = self.percent
        known = sets.where("parity is not null").groupBy("set_key").agg(F.min("doc").alias("doc"), F.first("parity").alias("parity"))

        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                apart = [least_difference(a, b) for a, b in zip(batch["x"].to_pylist(), batch["y"].to_pylist(), strict=True)]
                ok = (100 + percent) * np.array(apart, np.int64) <= (100 - percent) * batch["total"].to_numpy().astype(np.int64)
                yield batch.select(["a", "b", "total", "doc_a", "doc_b"]).filter(pa.array(ok))

        both = pairs.join(known.toDF("a", "doc_a", "x"), "a").join(known.toDF("b", "doc_b", "y"), "b")
        return both.select("a", "b", "total", "doc_a", "doc_b", "x", "y").mapInArrow(near, LIKELY)

    def similar(self, pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
        """The pairs that differ little enough, by the sum of what they differ in over all fragments of the n-grams' order.

        Pairs are dealt into a square of blocks, by their first and second set. A block gets
        the n-grams of its own sets only, so the work grows with the number of pairs,
        and a set with very many partners is spread over a whole row of blocks.
        """
        words, percent = self.words, self.percent
        pairs = self.stored(self.likely(pairs, sets), f"{name}_likely")
        side = max(4, math.isqrt((pairs.agg(F.sum("total")).first()[0] or 0) // BLOCK))
        block = F.pmod(F.xxhash64("a"), F.lit(side)) * side + F.pmod(F.xxhash64("b"), F.lit(side))
        pairs = pairs.withColumn("block", block)
        ends = F.explode(F.array(F.struct(F.col("doc_a").alias("doc"), F.col("a").alias("set_key")), F.struct(F.col("doc_b").alias("doc"), F.col("b").alias("set_key"))))
        wanted = pairs.select("block", ends.alias("x")).groupBy("x.doc", "x.set_key").agg(F.collect_set("block").alias("blocks"))
        asked_for = self.spark.sparkContext.broadcast(id_marks(pairs))

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(marked(batch["doc"].to_numpy(), asked_for.value)))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, blocks = batch["set_key"].to_numpy(), batch["blocks"]
                copies, blocks = np.diff(blocks.offsets.to_numpy()), blocks.flatten().to_numpy()
                ends = np.cumsum(copies)
                for first, some in slices(batch["text"]):
                    gram, size = ngram_sets(some, words)
                    own = slice(first, first + len(some))
                    # Rows can repeat an id with another text.
                    right = np.repeat(set_keys(gram, size) == keys[own], copies[own])
                    text = np.repeat(np.arange(len(some)), copies[own])[right]
                    block = blocks[ends[first] - copies[first] : ends[first + len(some) - 1]][right]
                    n = size[text]
                    at = np.arange(n.sum()) + np.repeat((np.cumsum(size) - size)[text] - np.cumsum(n) + n, n)
                    group = np.repeat(block, n) * FRAGMENTS + (gram[at] >> 32) * FRAGMENTS // (1 << 31)
                    yield dealt("group", group, {"gram": gram[at], "set_key": np.repeat(keys[own][text], n)})
            release_memory()

        # A shuffle between both Python steps: in one stage, each task would hold two workers.
        texts = self.docs.mapInArrow(pick, "doc long, text binary").join(wanted.hint("merge"), "doc")
        fragments = texts.select("set_key", "blocks", "text").mapInArrow(cut, "group long, gram array<long>, set_key array<long>")

        def differ(some: pa.Table, asked: pa.Table) -> pa.Table:
            gram, key = flat(some, "gram"), flat(some, "set_key")
            order = np.lexsort((gram, key))
            gram, key = gram[order], key[order]
            once = (np.diff(key, prepend=-1) != 0) | (np.diff(gram, prepend=-1) != 0)  # rows can repeat
            gram, key = gram[once], key[once]
            known = np.sort(mix(gram.astype(np.uint64)) ^ mix(~key.astype(np.uint64)))
            a, b, apart = asked["a"].to_numpy(), asked["b"].to_numpy(), [np.empty(0, np.int64)]
            for lo in range(0, len(a), STEP):
                x, y = a[lo : lo + STEP], b[lo : lo + STEP]
                begin = np.searchsorted(key, x)
                n = np.searchsorted(key, x, side="right") - begin
                others = np.searchsorted(key, y, side="right") - np.searchsorted(key, y)
                at = np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)
                sought = mix(gram[at].astype(np.uint64)) ^ np.repeat(mix(~y.astype(np.uint64)), n)
                hit = known[np.minimum(np.searchsorted(known, sought), len(known) - 1)] == sought if len(known) else sought < 0
                total = np.append(0, np.cumsum(hit))
                apart.append(n + others - 2 * (total[np.cumsum(n)] - total[np.cumsum(n) - n]))
            return pa.table({"a": a, "b": b, "total": asked["total"], "apart": np.concatenate(apart)})

        every = F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))).alias("fragment")
        asked = pairs.select("a", "b", "total", "block", every).withColumn("group", F.col("block") * FRAGMENTS + F.col("fragment"))
        partial = fragments.groupBy("group").cogroup(asked.select("group", "a", "b", "total").groupBy("group")).applyInArrow(differ, f"{PAIRS}, apart long")
        summed = partial.groupBy("a", "b", "total").agg(F.sum("apart").alias("apart"))
        # Of n-grams in either set, as many may be in one only as the similarity leaves.
        return self.stored(summed.where((100 + percent) * F.col("apart") <= (100 - percent) * F.col("total").cast("long")).select("a", "b"), name)


def id_marks(pairs: DataFrame) -> np.ndarray:
    """Marks for all ids of ``pairs``, in a table of 8 MB at any size.

    It tells which texts to send. Ids that share a mark only send texts that no pair asks for.
    """

    def mark(table: pa.Table) -> pa.Table:
        doc, bits = table["doc"].to_numpy(), np.zeros(MARKS, bool)
        bits[doc // CHUNKS % MARKS] = True
        return pa.table({"chunk": table["chunk"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    ids = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc")).distinct()
    found = np.zeros((CHUNKS, MARKS // 8), np.uint8)
    for chunk, bits in ids.withColumn("chunk", F.pmod("doc", F.lit(CHUNKS))).groupBy("chunk").applyInArrow(mark, "chunk long, bits binary").collect():
        found[chunk] = np.frombuffer(bits, np.uint8)
    return found


def marked(docs: np.ndarray, marks: np.ndarray) -> np.ndarray:
    bit = docs // CHUNKS % MARKS
    return (marks[docs % CHUNKS, bit // 8] >> (7 - bit % 8).astype(np.uint8)) & 1 == 1


def unique_pairs(a: np.ndarray, b: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort((b, a))
    a, b, total = a[order], b[order], total[order]
    new = (np.diff(a, prepend=-1) != 0) | (np.diff(b, prepend=-1) != 0)
    return pa.RecordBatch.from_arrays([pa.array(a[new]), pa.array(b[new]), pa.array(total[new].astype(np.int32))], ["a", "b", "total"])


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    Documents link if the sets of their ``words``-word n-grams have a Jaccard similarity of
    ``percent`` hundredths or more. ``component_id`` is the smallest id that links
    reach. Null and empty texts have an empty set and no link, as has a row without
    an id. Rows that repeat an id are one document.
    """
    join = SimilarityJoin(docs, words, percent)
    sets = join.sets()
    groups = join.groups(sets)
    links = join.similar(join.first_pairs(groups), sets, "first")
    labels = join.stored(components(links), "first_components")
    links = links.union(join.similar(join.other_pairs(groups, labels), sets, "other"))
    # Texts under one id are one document.
    own = sets.where("size > 0").select("doc", "set_key")
    repeated = own.groupBy("doc").agg(F.min("set_key").alias("a"), F.max("set_key").alias("b")).where("a < b").select("doc", "a")
    links = links.union(own.join(repeated, "doc").where("set_key > a").select("a", F.col("set_key").alias("b")))
    labels = join.stored(components(links), "components")
    named = sets.select("doc", "size", "set_key").join(labels, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = named.where("size > 0").groupBy("component").agg(F.min("doc").alias("least"))
    # Sets without words have no component but their document's own.
    named = named.withColumn("component", F.when(F.col("size") > 0, F.col("component"))).join(least, "component", "left")
    found = named.groupBy("doc").agg(F.max("size").alias("size"), F.min(F.coalesce("least", "doc")).alias("component"))
    ids = docs.select("doc_id").join(found, F.col("doc_id") == F.col("doc"), "left")
    return ids.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles"), F.col("component").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return similar_groups(read_table(spark, folder, "documents"))
