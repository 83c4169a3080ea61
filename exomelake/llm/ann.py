"""Approximate nearest neighbours by an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.llm.vectors import HITS, best, matrix, usable
from exomelake.session import ship_package, work_dir
from exomelake.sources.tables import read_table


def centroids(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """``count`` centres of the sample's rows by Lloyd's method, from evenly spaced rows."""
    centres = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)].copy()
    for _ in range(rounds):
        cell = nearest(sample, centres)
        total = np.bincount(cell, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        centres[total > 0] = sums[total > 0] / total[total > 0, None]
    return centres


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(rows @ centres.T - 0.5 * (centres**2).sum(1), axis=1)


def traverse(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> np.ndarray:
    """Which pairs of centroids to search: nearest first, until they hold ``wanted`` vectors.

    ``first`` and ``second`` are a query's distances to the two codebooks. A heap
    holds the next pairs by their sum; a pair enters once its neighbours before it
    in either list have left.
    """
    left, right = np.argsort(first), np.argsort(second)
    a, b = first[left].tolist(), second[right].tolist()
    count = sizes[np.ix_(left, right)].tolist()
    taken = np.zeros(sizes.shape, bool)
    reached = [0] * len(a)
    heap, held = [(a[0] + b[0], 0, 0)], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        held += count[i][j]
        taken[left[i], right[j]] = True
        reached[i] = j + 1
        if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if i + 1 < len(a) and reached[i + 1] == j:
            heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
    return taken


class Nearest:
    """The ``k`` best hits so far of a block of queries, each searched in the cells that it chose."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, near: np.ndarray, k: int):
        self.ids, self.queries, self.near, self.k = ids, queries, near, k
        self.least = np.full(len(ids), -np.inf)
        self.found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def add(self, ids: np.ndarray, rows: np.ndarray, cells: np.ndarray) -> None:
        order = np.argsort(cells, kind="stable")
        ids, rows, cells = ids[order], rows[order], cells[order]
        score = np.full((len(self.ids), len(ids)), -np.inf)
        edges = np.flatnonzero(np.diff(cells, prepend=-1, append=-1))
        for lo, hi in zip(edges, edges[1:], strict=False):
            asked = np.flatnonzero(self.near[:, cells[lo]])
            score[asked, lo:hi] = self.queries[asked] @ rows[lo:hi].T
        score[self.ids[:, None] == ids] = -np.inf
        k = min(self.k, len(ids))
        bound = np.maximum(np.partition(score, -k, axis=1)[:, -k], self.least)
        # Products of equal vectors can differ in their last digits here; what is close goes on to be compared exactly.
        at, hit = np.nonzero((score >= (bound - 1e-9 * np.abs(np.where(np.isfinite(bound), bound, 0)))[:, None]) & (score > -np.inf))
        exact = np.einsum("ij,ij->i", self.queries[at], rows[hit])
        at, hit, exact = (np.append(a, b) for a, b in zip(self.found, (at, ids[hit], exact), strict=True))
        order = np.lexsort((hit, -exact, at))
        place = np.arange(len(at)) - np.searchsorted(at[order], at[order])
        order = order[place < self.k]
        self.found = at[order], hit[order], exact[order]
        last = place[place < self.k] == self.k - 1
        self.least[at[order][last]] = exact[order][last]

    def hits(self) -> pa.RecordBatch:
        at, hit, score = self.found
        return pa.RecordBatch.from_arrays([self.ids[at], hit, score], ["query_id", "vec_id", "score"])


def approximate_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    cells: int = 32,
    share: float = 0.6,
    sample: int = 20_000,
    size: int = 2048,
    spread: int = 8,
) -> DataFrame:
    """(query_id, rank, vec_id, score): ``k`` vectors with about the largest inner products for each query.

    Two codebooks of ``cells`` centroids quantise the two halves of all vectors;
    they are fitted to about ``sample`` vectors, whatever the table's size. A query
    searches the pairs of centroids with the largest summed products until those
    hold the ``share`` of all vectors, and ranks their vectors by the exact
    product. Vectors without near neighbours need a large share for a good
    recall; clustered ones do with a hundredth. Ties go to smaller ids. Queries
    never find their own id.

    Vectors and queries stand in groups of about ``size`` from neighbouring cells. A
    group of queries only meets groups with cells that one of them chose, divided
    among ``spread`` tasks, each of which sends ``k`` hits a query at most.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work_dir(spark, "neighbours")
    total = vectors.count()
    drawn = vectors.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 20)) < min(1.0, sample / max(1, total)) * (1 << 20))
    points = np.array([r[0] for r in drawn.select("embedding").collect() or vectors.select("embedding").limit(1).collect()], np.float64)
    if not len(points):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    half = points.shape[1] // 2
    books = centroids(points[:, :half], cells), centroids(points[:, half:], cells)
    shape = len(books[0]), len(books[1])

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["embedding"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
            cell = nearest(rows[:, :half], books[0]) * shape[1] + nearest(rows[:, half:], books[1])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(cell, pa.int32())], ["vec_id", "embedding", "cell"])

    def grouped(rows: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """Groups of rows in the order of their cells, and how many rows each cell has."""
        index = rows.mapInArrow(quantise, "vec_id long, embedding array<float>, cell int")
        sizes = np.zeros(shape[0] * shape[1], np.int64)
        for cell, n in index.groupBy("cell").count().collect():
            sizes[cell] = n
        of_cell = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("cell") + 1)
        place = of_cell(np.cumsum(sizes) - sizes) + F.pmod(F.xxhash64("vec_id"), of_cell(np.maximum(sizes, 1)))
        lists = [F.collect_list(c).alias(c) for c in ("vec_id", "embedding", "cell")]
        return index.groupBy(F.floor(place / size).alias("group")).agg(*lists), sizes

    found, sizes = grouped(vectors)
    firsts = (np.cumsum(sizes) - sizes) // size
    lasts = (np.cumsum(sizes) - 1) // size

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, wanted = [], []
            for i in range(batch.num_rows):
                asked = matrix(batch["embedding"], i)
                one, two = -(asked[:, :half] @ books[0].T), -(asked[:, half:] @ books[1].T)
                taken = np.array([traverse(a, b, sizes.reshape(shape), int(share * total) + k) for a, b in zip(one, two, strict=True)])
                marks.append(np.packbits(taken).tobytes())
                chosen = np.flatnonzero(taken.reshape(len(asked), -1).any(0) & (sizes > 0))
                wanted.append(np.unique(np.concatenate([np.arange(firsts[c], lasts[c] + 1) for c in chosen])))
            columns = [batch["group"], batch["vec_id"], batch["embedding"], pa.array(marks, pa.binary()), pa.array(wanted, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["block", "vec_id", "embedding", "near", "wanted"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for i in range(batch.num_rows):
                ids, rows = batch["vec_id"][i].values.to_numpy(), matrix(batch["embedding"], i)
                if not batch["near"][i].is_valid:
                    block.add(ids, rows, batch["cell"][i].values.to_numpy())
                    continue
                if block:
                    yield block.hits()
                near = np.unpackbits(np.frombuffer(batch["near"][i].as_py(), np.uint8), count=len(ids) * sizes.size)
                block = Nearest(ids, rows, near.reshape(len(ids), -1), k)
        if block:
            yield block.hits()

    # Kept, so that cells are chosen once.
    asked = grouped(queries)[0].mapInArrow(probe, "block long, vec_id array<long>, embedding array<array<float>>, near binary, wanted array<long>").checkpoint()
    met = asked.select("block", F.explode("wanted").alias("group")).join(found, "group")
    met = met.select("block", F.pmod("group", F.lit(spread)).alias("part"), "vec_id", "embedding", "cell", F.lit(None).cast("binary").alias("near"))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))).alias("part")
    heads = asked.select("block", parts, "vec_id", "embedding", F.lit(None).cast("array<int>").alias("cell"), "near")
    # Queries come first in their part, then the vectors that they meet.
    dealt = heads.union(met).repartition(max(1, asked.count()) * spread, "block", "part").sortWithinPartitions("block", "part", F.col("near").isNull())
    return best(dealt.select("vec_id", "embedding", "cell", "near").mapInArrow(search, HITS.format("double")), k)


def near_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors of each one whose id is divisible by 20."""
    vectors = usable(read_table(spark, folder, "embeddings")).where(F.exists("embedding", lambda x: x != 0))
    return approximate_top_k(vectors, vectors.where("vec_id % 20 = 0"))
