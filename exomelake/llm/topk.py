"""Exact search for the largest inner products, by the threshold algorithm."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.llm.vectors import HITS, best, usable
from exomelake.session import ship_package
from exomelake.sources.tables import read_table


def threshold_search(rows: np.ndarray, order: np.ndarray, query: np.ndarray, ids: np.ndarray, own: int, k: int):
    """The ``k`` highest (score, id) of ``rows @ query``, without row ``own``.

    ``order`` holds each dimension's rows by rising value. The lists are read from
    the end that the query favours, twice as deep each time. No unseen row can
    score more than the values at the depth reached; once the kth score is above
    that, the search ends. Unseen rows that are fewer than the next places of one list
    are all scored, as finding them in the lists would take longer.
    """
    size, across, up = len(rows), np.arange(rows.shape[1]), query > 0
    seen = ids == own
    left = size - np.count_nonzero(seen)
    kept, scores = np.empty(0, np.int64), np.empty(0, rows.dtype)
    done = 0
    while left:
        depth = min(size, max(8, done * 2))
        rest = left <= depth - done
        reached = np.full(size, rest)
        if not rest:
            reached[order[size - depth : size - done, up]] = True
            reached[order[done:depth, ~up]] = True
        new = np.flatnonzero(reached & ~seen)
        seen[new] = True
        left -= len(new)
        kept, scores = np.append(kept, new), np.append(scores, rows.take(new, axis=0) @ query)
        if len(kept) > k:
            # Few rows score as much as the kth, and only these need an order.
            high = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            top = high[np.lexsort((ids[kept[high]], -scores[high]))[:k]]
            kept, scores = kept[top], scores[top]
        done = depth
        if left and len(kept) == k:
            edge = order[np.where(up, size - 1 - done, done), across]
            if scores.min() > rows[edge, across] @ query:
                break
    return ids[kept], scores


class Part:
    """Some of the vectors, with each dimension's order."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.order = ids, np.argsort(rows, axis=0, kind="stable").astype(np.int32)
        self.rows, self.doubles, self.largest = rows, rows.astype(np.float64), np.abs(rows.astype(np.float64)).max()

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
        """The ``k`` best hits of each query."""
        rows = self.rows
        if self.largest * np.abs(queries.astype(np.float64)).max() * rows.shape[1] < 2.0**53:  # else doubles wouldn't be exact
            rows, queries = self.doubles, queries.astype(np.float64)
        out = [
            (np.full(len(hit), own), hit, score.astype(np.int64))
            for own, query in zip(ids, queries, strict=True)
            for hit, score in [threshold_search(rows, self.order, query, self.ids, own, k)]
        ]
        return pa.RecordBatch.from_arrays([np.concatenate(c) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, size: int = 16384) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest integer inner products with other vectors.

    Components become floor(``scale`` * x). Vectors are dealt to parts of about
    ``size``, and a copy of each query is sent to every part. Both travel as rows of one
    shuffle, so neither side is ever whole in one place. A part gives ``k`` rows a query at
    most, of which the best are ranked. Queries never find their own id; those with
    nothing else to find have no row.
    """
    ship_package(vectors.sparkSession)
    parts = max(1, -(-vectors.count() // size))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("embedding")
    found = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), F.lit(False).alias("asked"), "vec_id", whole)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")
    asked = queries.select(every, F.lit(True).alias("asked"), "vec_id", whole)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, table = None, [], None
        for batch in batches:
            marks = np.stack([batch["part"].to_numpy(), batch["asked"].to_numpy(zero_copy_only=False)])
            edges = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1), batch.num_rows]
            for start, stop in itertools.pairwise(edges):
                if start == stop:
                    continue
                ids = batch["vec_id"].slice(start, stop - start).to_numpy()
                rows = batch["embedding"].slice(start, stop - start).flatten().to_numpy().reshape(len(ids), -1)
                if marks[0, start] != part:
                    part, held, table = marks[0, start], [], None
                if not marks[1, start]:
                    held.append((ids, rows))
                    continue
                if held:
                    table, held = Part(*map(np.concatenate, zip(*held, strict=True))), []
                if table:
                    yield table.search(ids, rows, k)

    dealt = found.unionByName(asked).repartition(parts, "part").sortWithinPartitions("part", "asked")
    return best(dealt.mapInArrow(search, HITS.format("long")), k)


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest integer inner products of each vector whose id is divisible by 100."""
    vectors = usable(read_table(spark, folder, "embeddings"))
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"))
