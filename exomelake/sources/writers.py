"""Writing result tables and per-sample text files.

Reports are stored as Parquet partitioned by their keys with dynamic
partition overwrite, so a rerun replaces only the partitions it writes and
concurrent jobs for other samples are untouched. Text files (VCF, FASTQ,
reports) are written as ordered parts by Spark over range partitions; one
executor task per file then puts its parts together. No file content and no
list of files passes through the driver.
"""

from __future__ import annotations

import hashlib
import math
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.sources.files import file_system


def write_partitioned(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet") -> None:
    """Store ``df`` under ``path`` partitioned by ``keys``, replacing only those partitions.

    Rows are dealt out by key first, so that a key has few files; large keys are split.
    """
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .format(fmt)
        .save(path)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), jvm


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate results that the caller wrote in this run."""
    fs, jvm = _fs(spark, path)
    fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)


def last_version(spark: SparkSession, path: str) -> int:
    """The highest number among the complete tables in the numbered folders below ``path``; 0 without any."""
    fs, jvm = _fs(spark, path)
    done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")) or []
    return max((int(s.getPath().getParent().getName()) for s in done), default=0)


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the next numbered table below ``path``, and return it as stored.

    Tables of earlier runs stay as they are, so that what was read from them still reads.
    """
    spark = df.sparkSession
    table = f"{path}/{last_version(spark, path) + 1:08d}"
    df.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


# About 2M text lines (a few hundred MB of FASTQ or VCF) per write task.
LINES_PER_PARTITION = 2_000_000


def _join_parts(batches):
    """Put the part files of each folder, in order, into its target file."""
    import pandas as pd
    import pyarrow.fs as pafs

    for pdf in batches:
        out = []
        for target, folder in zip(pdf["target"], pdf["folder"]):
            source, inside = file_system(folder)
            parts = [f.path for f in source.get_file_info(pafs.FileSelector(inside)) if f.base_name.startswith("part-")]
            fs, dest = file_system(target)
            fs.create_dir(dest.rsplit("/", 1)[0], recursive=True)
            total, digest = 0, hashlib.md5()
            # compression=None: copy bytes as they are, never by file extension.
            with fs.open_output_stream(dest, compression=None) as w:
                for part in sorted(parts, key=lambda p: (len(p), p)):
                    with source.open_input_stream(part, compression=None) as r:
                        while chunk := r.read(8 << 20):
                            w.write(chunk)
                            digest.update(chunk)
                            total += len(chunk)
            out.append((target, total, digest.hexdigest()))
        yield pd.DataFrame(out, columns=["target", "bytes", "md5"])


def write_text_files(
    df: DataFrame,
    staging: str,
    key: str,
    order: list[str],
    target: str,
    text_col: str = "line",
    compression: str | None = None,
    lines_per_partition: int = LINES_PER_PARTITION,
) -> DataFrame:
    """Write one text file per ``key`` value, lines in ``order``; returns each file's (target, bytes, md5).

    ``target`` is a column holding each key's final file path. Lines are stored first, so
    that the work behind them is done once, and then
    range-partitioned on (key, order), at most about ``lines_per_partition`` to
    a task, so a key's part files follow its order whether it has one or many.
    One executor task per key streams its parts into the target (gzip members
    concatenate into valid gzip). A task that runs again writes the same file.
    The parts, made by this call, are removed at the end. ``key`` values must
    be plain names (sample IDs).
    """
    from exomelake.session import ship_package

    spark = df.sparkSession
    ship_package(spark)
    base = f"{staging.rstrip('/')}/{uuid.uuid4().hex}"
    df.select(key, target, *order, text_col).write.parquet(f"{base}/lines")
    keyed = spark.read.parquet(f"{base}/lines")
    keyed.groupBy(key).agg(F.min(target).alias("target"), F.count(F.lit(1)).alias("n")).write.parquet(f"{base}/keys")
    keys = spark.read.parquet(f"{base}/keys")
    lines = keys.agg(F.sum("n")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(lines / lines_per_partition))
    writer = keyed.repartitionByRange(tasks, key, *order).sortWithinPartitions(key, *order).select(key, text_col).write.partitionBy(key)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(f"{base}/parts")
    folders = keys.select("target", F.concat(F.lit(f"{base}/parts/{key}="), F.col(key)).alias("folder"))
    folders.repartition(tasks, "folder").mapInPandas(_join_parts, "target string, bytes long, md5 string").write.parquet(f"{base}/files")
    for name in ("lines", "keys", "parts"):
        remove_folder(spark, f"{base}/{name}")
    return spark.read.parquet(f"{base}/files")


GENOTYPES = np.frombuffer(b"0/0\t0/1\t1/1\t", np.uint32)
#: Text of genotypes that a task holds at once.
GENOTYPE_BYTES = 8 << 20


def write_cohort_vcf(alleles: DataFrame, samples: DataFrame, target: str) -> DataFrame:
    """Write one VCF with a column for each of ``samples``; returns its (target, bytes, md5).

    ``alleles`` has the carriers of each allele as ``samples`` and ``copies``, and the order of
    its ``contig``. Samples that don't carry it count as reference. The list of all samples
    goes to every task, as it is in every line: one short ID for each.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    spark = alleles.sparkSession
    names = [r.sample_id for r in samples.orderBy("sample_id").collect()]
    known = spark.sparkContext.broadcast(names)
    size = max(1, GENOTYPE_BYTES // (4 * max(1, len(names))))

    def fill(batches):
        every = pa.array(known.value, pa.string())
        for whole in batches:
            for start in range(0, whole.num_rows, size):
                batch = whole.slice(start, size)
                cells = np.full((batch.num_rows, len(every)), GENOTYPES[0])
                allele = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["samples"]).to_numpy())
                place = pc.index_in(batch["samples"].flatten(), every).to_numpy()
                cells[allele, place] = GENOTYPES[np.minimum(batch["copies"].flatten().to_numpy(), 2)]
                lines = [f"{line}\t{row.tobytes()[:-1].decode()}" for line, row in zip(batch["line"].to_pylist(), cells, strict=True)]
                columns = [*(batch[c] for c in ("contig", "chrom", "pos", "ref", "alt")), pa.array(lines, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["contig", "chrom", "pos", "ref", "alt", "line"])

    fixed = F.concat_ws("\t", "chrom", F.col("pos").cast("string"), F.lit("."), "ref", "alt", F.lit("."), F.lit("."), F.lit("."), F.lit("GT"))
    schema = "contig int, chrom string, pos long, ref string, alt string, line string"
    body = alleles.select("contig", "chrom", "pos", "ref", "alt", fixed.alias("line"), "samples", "copies").mapInArrow(fill, schema)
    columns = ["#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT", *names]
    head = '##fileformat=VCFv4.2\n##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">\n' + "\t".join(columns)
    lines = spark.createDataFrame([(0, "", 0, "", "", head)], schema).union(body)
    keyed = lines.withColumn("file", F.lit("cohort")).withColumn("path", F.lit(target))
    return write_text_files(keyed, f"{target}.parts", "file", ["contig", "chrom", "pos", "ref", "alt"], "path")


def _write_rows(batches):
    import pandas as pd

    for pdf in batches:
        out = []
        for target, text in zip(pdf["target"], pdf["text"]):
            fs, path = file_system(target)
            fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
            data = text.encode("utf-8")
            with fs.open_output_stream(path, compression=None) as f:
                f.write(data)
            out.append((target, len(data)))
        yield pd.DataFrame(out, columns=["target", "bytes"])


CHUNK_BYTES = 8 << 20


def _read_into(path: str, out=None) -> str | None:
    """MD5 of a file, whose bytes also go to ``out``; None if it can't be read."""
    digest = hashlib.md5()
    try:
        fs, p = file_system(path)
        stream = fs.open_input_stream(p, compression=None)
    except OSError:
        return None
    with stream:
        while True:
            try:
                chunk = stream.read(CHUNK_BYTES)
            except OSError:
                return None
            if not chunk:
                return digest.hexdigest()
            digest.update(chunk)
            if out:
                out.write(chunk)


def _copy(source: str, target: str, expected: str | None) -> tuple[str | None, str]:
    """Digest and status of one file after copying it, unless something else is at ``target``."""
    from pyarrow.fs import FileType

    fs, place = file_system(target)
    if fs.get_file_info(place).type != FileType.NotFound:
        md5 = _read_into(source)
        return (md5, "published" if md5 == _read_into(target) else "conflict") if md5 else (expected, "unreadable")
    folder, name = place.rsplit("/", 1)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs.create_dir(f"{folder}/md5sums", recursive=True)
    with fs.open_output_stream(part, compression=None) as out:
        md5 = _read_into(source, out)
    written = _read_into(target.rsplit("/", 1)[0] + "/" + part.rsplit("/", 1)[1])
    if md5 is None or md5 != written or (expected and md5 != expected):
        fs.delete_file(part)
        return (md5 or expected, "mismatch" if md5 else "unreadable")
    fs.move(part, place)
    with fs.open_output_stream(f"{folder}/md5sums/{name}.md5", compression=None) as out:
        out.write(f"{md5}  {name}\n".encode())
    return md5, "published"


def _compare(source: str, target: str, expected: str | None) -> tuple[str | None, str]:
    """Digest and status of a file that is at its target already; ``unverified`` if one of them can't be read."""
    md5, there = _read_into(source), _read_into(target)
    return (md5, "published" if md5 == there else "conflict") if md5 and there else (md5 or expected, "unverified")


def _copy_rows(batches):
    known = {"pending": _copy, "unverified": _compare}
    for pdf in batches:
        done = [
            known[r.status](r.source, r.target, r.md5) if r.status in known else (r.md5, r.status)
            for r in pdf.itertuples(index=False)
        ]
        yield pdf.assign(md5=[md5 for md5, _ in done], status=[status for _, status in done])


def copy_files(files: DataFrame) -> DataFrame:
    """Copy each ``pending`` row's ``source`` to its ``target`` on the executors, and set ``md5`` and ``status``.

    Bytes stream through in chunks. A copy gets its name, and an
    ``md5sums/<name>.md5`` beside it, only once its digest read back equals the source's and
    the known ``md5``: then it is ``published``, else a ``mismatch``. What is already at the
    target stays: the same bytes are ``published``, others a ``conflict``. A
    source that can't be read is ``unreadable``. Rows that come as ``unverified`` have a file
    at their target without a known digest: both are read and compared. Files for one
    target are handled in turn.
    """
    from exomelake.session import ship_package

    ship_package(files.sparkSession)
    tasks = min(1000, max(1, files.where("status in ('pending', 'unverified')").count()))
    dealt = files.repartition(tasks, F.coalesce("target", "source")).sortWithinPartitions("target", "source")
    return dealt.mapInPandas(_copy_rows, files.schema)


def write_small_files(df: DataFrame, target: str = "target", text: str = "text") -> DataFrame:
    """Write each row's ``text`` to the file named by ``target``, from the executors.

    For many tiny files (checksum sidecars) nothing passes through the
    driver: each task writes its rows' files with Arrow's file-system layer
    and returns (target, bytes). Rewriting is idempotent.
    """
    from exomelake.session import ship_package

    ship_package(df.sparkSession)
    rows = df.select(df[target].alias("target"), df[text].alias("text"))
    return rows.mapInPandas(_write_rows, "target string, bytes long")
