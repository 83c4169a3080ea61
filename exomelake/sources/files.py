"""Readers for raw files: store listings, sample lists, the registry, text files.

These turn files as a facility keeps them into the tables the jobs read:
a store listing becomes ``store_entries``-shaped rows, and VCF, FASTQ and BED
text files become ``(source, line_no, line)`` rows.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES_SCHEMA = "source string, line_no long, line string"
BATCH_LINES = 50_000
MOST_TASKS = 10_000


def file_system(path: str):
    """The Arrow file system of a path or URI, and the path within it."""
    import pyarrow.fs as pafs

    path = re.sub("^file:/+", "/", path)
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


#: Small files and folders share tasks: each task has a fixed cost.
TASK_BYTES = 32 << 20
TASK_FOLDERS = 100


def task_count(spark: SparkSession, items: int, wanted: int) -> int:
    """``wanted`` tasks, but enough for all cores, and no more than there are ``items``."""
    return max(1, min(items, max(wanted, 4 * spark.sparkContext.defaultParallelism), MOST_TASKS))


def spread_ranges(ranges: DataFrame) -> DataFrame:
    """Byte ranges of files (``path``, ``start``, ``stop``), dealt to tasks by their size."""
    count, size = ranges.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("stop") - F.col("start")), F.lit(0))).first()
    return ranges.repartition(task_count(ranges.sparkSession, count, -(-size // TASK_BYTES)), "path", "start")


ENTRIES = "path string, name string, is_dir boolean, size long, modified timestamp"


def _list_folders(batches):
    import os

    import pandas as pd
    from pyarrow.fs import FileSelector, FileType

    def entries(rows):
        out = pd.DataFrame(rows, columns=["path", "name", "is_dir", "size", "modified"])
        return out.astype({"size": "Int64", "modified": "datetime64[us, UTC]"})

    rows = []
    for pdf in batches:
        for folder in pdf["path"]:
            fs, place = file_system(folder)
            for found in fs.get_file_info(FileSelector(place)):
                # Links aren't followed: they can lead back up.
                is_dir = found.type == FileType.Directory and not os.path.islink(found.path)
                rows.append((f"{folder}/{found.base_name}", found.base_name, is_dir, None if is_dir else found.size, found.mtime))
            if len(rows) >= BATCH_LINES:
                yield entries(rows)
                rows = []
    yield entries(rows)


def scan_store(spark: SparkSession, store: str, roots: list[str]) -> DataFrame:
    """(store, path, name, is_dir, size, modified) of everything below ``roots``, empty folders included.

    All folders of one depth are listed at once, spread over the cluster, and their
    subfolders come next. No file is opened.
    """
    from exomelake.session import ship_package, work_dir

    ship_package(spark)
    out = f"{work_dir(spark, 'scans')}/{uuid.uuid4().hex}"
    level, left, depth = spark.createDataFrame([(root.rstrip("/"),) for root in roots], "path string"), len(roots), 0
    while left:
        level.repartition(task_count(spark, left, left // TASK_FOLDERS), "path").mapInPandas(_list_folders, ENTRIES).write.parquet(f"{out}/depth={depth}")
        level = spark.read.schema(ENTRIES).parquet(f"{out}/depth={depth}").where("is_dir").select("path")
        left, depth = level.count(), depth + 1
    return spark.read.schema(ENTRIES).parquet(*[f"{out}/depth={n}" for n in range(depth)]).select(F.lit(store).alias("store"), "*")


def read_sample_list(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Sample IDs, one per line (trailing white space dropped), optionally of one year."""
    ids = spark.read.text(path).select(F.rtrim("value").alias("sample_id")).filter(F.col("sample_id") != "")
    if year is not None:
        ids = ids.filter(F.substring("sample_id", 3, 2) == f"{year % 100:02d}")
    return ids.distinct()


def read_registry(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """A registry table or query over JDBC, split on a numeric key when given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties,
    )


def _text_splits(split_bytes: int):
    def split(batches):
        import pandas as pd

        for pdf in batches:
            rows = []
            for path, source in zip(pdf["path"], pdf["source"], strict=True):
                fs, p = file_system(path)
                size = fs.get_file_info(p).size
                # Compressed text can only be read from its start.
                step = max(size, 1) if path.endswith((".gz", ".bz2")) else split_bytes
                rows += [(path, source, at, min(at + step, size), 0) for at in range(0, size, step)]
            yield pd.DataFrame(rows, columns=["path", "source", "start", "stop", "lines"])

    return split


def _count_lines(batches):
    for pdf in batches:
        counts = []
        for r in pdf.itertuples(index=False):
            fs, p = file_system(r.path)
            with fs.open_input_file(p) as fh:
                fh.seek(r.start)
                counts.append(sum(fh.read(min(CHUNK_BYTES, r.stop - at)).count(b"\n") for at in range(r.start, r.stop, CHUNK_BYTES)))
        yield pdf.assign(lines=counts)


def _numbered_lines(path: str, start: int, stop: int, before: int):
    """(number, line) of the lines that start within a range of bytes, with ``before`` line feeds before it."""
    import bz2
    import gzip
    import io

    fs, p = file_system(path)
    with fs.open_input_file(p) as raw:
        packed = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else bz2.BZ2File(raw) if path.endswith(".bz2") else None
        text, at = io.BufferedReader(packed or raw, 1 << 20), start
        if start:
            text.seek(start - 1)
            at += len(text.readline()) - 1
            before += at > start
        while (packed or at < stop) and (line := text.readline()):
            before, at = before + 1, at + len(line)
            yield before, line.removesuffix(b"\n").decode("utf-8", "replace")


def _lines_of(batches):
    from itertools import islice

    import pyarrow as pa

    ranges = (r for batch in batches for r in batch.to_pylist())
    lines = ((r["source"], n, line) for r in ranges for n, line in _numbered_lines(r["path"], r["start"], r["stop"], r["before"]))
    while rows := list(islice(lines, BATCH_LINES)):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["source", "line_no", "line"])


def read_text_lines(spark: SparkSession, paths: list[str] | DataFrame, source_col: str | None = None, split_bytes: int = 128 << 20) -> DataFrame:
    """Text files (plain, gzip or bzip2) as ``(source, line_no, line)`` rows.

    Tasks share plain files of more than ``split_bytes``: each first counts the line feeds
    in its range of bytes, and the sums number the lines of all ranges. A compressed
    file is streamed by one task. Only a line feed ends a line. ``source`` is the path
    unless ``paths`` is a DataFrame with a ``source_col`` naming each file differently.
    """
    from exomelake.session import ship_package, work_dir

    ship_package(spark)
    work_dir(spark, "text")
    if isinstance(paths, DataFrame):
        files = paths.select("path", F.col(source_col or "path").alias("source"))
    else:
        files = spark.createDataFrame([(p, p) for p in paths], "path string, source string")
    schema = "path string, source string, start long, stop long, lines long"
    count = files.count()
    splits = files.repartition(task_count(spark, count, count // TASK_FOLDERS), "path").mapInPandas(_text_splits(split_bytes), schema).checkpoint()
    shared = splits.groupBy("path").count().where("count > 1").select("path")
    counted = spread_ranges(splits.join(shared, "path", "left_semi").select(*splits.columns)).mapInPandas(_count_lines, schema).checkpoint()
    splits = splits.join(shared, "path", "left_anti").select(*splits.columns).union(counted)
    before = F.sum("lines").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("before", F.coalesce(before, F.lit(0)))
    return spread_ranges(splits).mapInArrow(_lines_of, LINES_SCHEMA)


CHUNK_BYTES = 8 << 20


def _digest(batches):
    import hashlib

    import pandas as pd

    for pdf in batches:
        out = []
        for path in pdf["path"]:
            fs, p = file_system(path)
            h = hashlib.md5()
            size = 0
            with fs.open_input_stream(p, compression=None) as fh:
                while True:
                    chunk = fh.read(CHUNK_BYTES)
                    if not chunk:
                        break
                    h.update(chunk)
                    size += len(chunk)
            out.append((path, h.hexdigest(), size))
        yield pd.DataFrame(out, columns=["path", "md5", "size"])


def digest_files(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """MD5 of each file in ``paths`` (column ``path``), read in 8 MiB chunks on executors.

    Files of any size are hashed in bounded memory; files spread over tasks
    by path, so a cohort's BAMs are digested in parallel.
    """
    from exomelake.session import ship_package

    ship_package(spark)
    n = max(1, paths.count())
    return paths.select("path").repartition(n, "path").mapInPandas(_digest, "path string, md5 string, size long")
