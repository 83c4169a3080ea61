"""Usable vectors, and the hits of the two vector searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HITS = "query_id long, vec_id long, score {}"


def finite(vectors: DataFrame, below: float = float("inf")) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that hold one number between ``-below`` and ``below`` for each dimension.

    The number of dimensions is the most frequent length.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < below))
    rows = vectors.select("vec_id", "embedding").where("size(embedding) > 0").where(whole)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def usable(vectors: DataFrame) -> DataFrame:
    """The finite vectors that have an id; rows repeated with the same id and vector count once."""
    return finite(vectors.where("vec_id is not null")).dropDuplicates()


def matrix(column: pa.Array, row: int) -> np.ndarray:
    """The vectors of one block, as doubles."""
    inner = column[row].values
    return inner.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(inner), -1)


def best(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to smaller ids, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
