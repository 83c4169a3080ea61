"""Shared steps of the corpus operators: tokenizer files and Python over Arrow batches."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from exomelake.session import ship_package

_KEPT: dict = {}


def keep_one(key: tuple, make: Callable[[], object]):
    """``make()``, which this Python worker keeps until something else is asked for.

    Workers serve one stage after the other. Without this, models, vocabularies and
    tables of all stages would add up in their memory.
    """
    if key not in _KEPT:
        _KEPT.clear()
        release_memory()
        _KEPT[key] = make()
    return _KEPT[key]


def release_memory() -> None:
    """Return what this process has freed to the system: a Python worker stays idle between its tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def tokenizer_spec(spark: SparkSession, name: str, folder: str | None = None):
    """The text of a tokenizer's JSON file, as a broadcast: a vocabulary has a fixed size.

    Only the process that plans the job needs the file. ``folder`` defaults to
    the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def map_columns(df: DataFrame, columns: list[str], function: Callable[..., dict], schema: str, keep: bool = False) -> DataFrame:
    """Run ``function(*columns)`` on each Arrow batch; it returns lists or arrays by output column.

    With ``keep``, all columns of ``df`` stay, but for those of the same name as
    a new one. Otherwise only ``columns`` reach Python, and the result has the new ones only.
    """
    ship_package(df.sparkSession)
    made = StructType.fromDDL(schema)
    kept = [f.name for f in df.schema if keep and f.name not in made.names]
    # Kept columns that the function reads come back as they are, so that no text is sent twice.
    read = [c for c in columns if c in kept]
    rest = [c for c in kept if c not in read]
    sent = df.select(*columns, *([F.struct(*rest).alias("_row")] if rest else []))
    arrow = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = function(*batch.columns[: len(columns)])
            new = [pa.array(found[f.name], f.type) for f in arrow]
            back = [*read, *batch.schema.names[len(columns) :]]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in back], *new], [*back, *arrow.names])
        release_memory()

    types = StructType([sent.schema[c] for c in (*read, *(["_row"] if rest else []))] + made.fields)
    order = [F.col(c) if c in read else F.col("_row").getField(c).alias(c) for c in kept]
    return sent.mapInArrow(run, types).select(*order, *made.names)
