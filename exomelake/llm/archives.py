"""Web pages as WARC archives: one Zstandard frame for each record, with a dictionary in front.

Records are short and much alike. A dictionary built from some of them lets each one be
compressed on its own, and so be read on its own, at nearly the size of a whole
compressed file. It stands in a skippable frame at the start of every archive, as the
format ``.warc.zst`` has it.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.session import job_dir, ship_package
from exomelake.sources.files import file_system
from exomelake.sources.tables import read_table
from exomelake.sources.writers import remove_folder

DICTIONARY_FRAME = 0x184D2A5D.to_bytes(4, "little")
COMPRESSED = 0xFD2FB528.to_bytes(4, "little")
ARCHIVES = "path string, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, intact boolean"
ID, REVISIT = "urn:page:", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes that are turned into one batch of rows.
BATCH_BYTES = 1 << 24


def warc_record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record; fields without a value are left out."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\nWARC-Type: {kind}\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A page as ``response``, or as ``revisit`` of the page ``refers_to``, which has the same payload.

    A revisit has the response's HTTP header only; that still tells the payload's length.
    """
    fields = {
        "WARC-Record-ID": f"<{ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # White space would end the field.
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Refers-To": None if refers_to is None else f"<{ID}{refers_to}>",
        "Content-Type": "application/http;msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return warc_record("response", fields, http + payload) if refers_to is None else warc_record("revisit", fields, http)


def build_dictionary(pages: DataFrame, date: str, sample: int = 2000, longest: int = 1 << 14, size: int = 112_640) -> bytes | None:
    """A dictionary of ``size`` bytes from about ``sample`` records, of each at most the first ``longest`` bytes.

    These bounds only affect how small the archives get. None if there are too few records.
    """
    share = min(1.0, sample / max(1, pages.count()))
    drawn = pages.where(F.pmod(F.xxhash64("digest", "page_id"), F.lit(1 << 20)) < share * (1 << 20))
    some = drawn.select("page_id", "url", F.substring("payload", 1, longest).alias("payload"), "digest").limit(2 * sample).collect()
    records = [page_record(r.page_id, r.url, bytes(r.payload), r.digest, None, date) for r in some]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, records)) // 8), records).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return None


def write_archives(pages: DataFrame, folder: str, dictionary: bytes | None, date: str, largest: int = 1 << 30) -> DataFrame:
    """Write all pages below ``folder``; returns (path, records, bytes) of the archives, each about ``largest`` bytes at most.

    ``pages`` has ``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``. Each task
    writes its own archives under new names, so one that runs again spoils nothing:
    only the archives listed in the result count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if words:
            words.precompute_compress(level=3)
        pack = zstandard.ZstdCompressor(level=3, dict_data=words).compress
        front = b""
        if dictionary:
            small = zstandard.ZstdCompressor(level=19).compress(dictionary)
            front = DICTIONARY_FRAME + struct.pack("<I", len(small)) + small
        info = warc_record("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
        fs, place = file_system(folder)
        fs.create_dir(place, recursive=True)
        out, done, count, size = None, [], 0, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.zst", 0
                    out = fs.open_output_stream(f"{place}/{name}", compression=None)
                    size = out.write(front + pack(info))
                size += out.write(pack(page_record(*row, date)))
                count += 1
                if size >= largest:
                    out.close()
                    done.append((f"{folder}/{name}", count, size))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", count, size))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["path", "records", "bytes"])

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, ARCHIVES)


def records_of(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and block of each record of an archive, one at a time."""
    fs, place = file_system(path)
    with fs.open_input_stream(place, compression=None) as stream:
        start, words = stream.read(8), None
        if start[:4] == DICTIONARY_FRAME:
            words = stream.read(struct.unpack("<I", start[4:])[0])
            words = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(words) if words[:4] == COMPRESSED else words)
        else:
            stream.close()
            stream = fs.open_input_stream(place, compression=None)
        text = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=words).stream_reader(stream, read_across_frames=True), 1 << 20)
        while text.readline():
            fields = {}
            while line := text.readline().strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            yield fields, text.read(int(fields["content-length"]))
            text.read(4)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The pages in the archives named by ``path``: one row for each response or revisit.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for revisits,
    whose own ``payload`` is null. ``intact`` tells whether a response's payload has the
    length and digest that its header states.
    """
    ship_package(archives.sparkSession)
    schema = RECORDS + (", payload binary" if payloads else "")
    names = [c.split()[0] for c in schema.split(", ")]

    def number(value: str | None) -> int | None:
        digits = (value or "")[len(ID) + 1 : -1]
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.binary()][: len(names)]
        rows, held = [], 0

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for path in batch["path"].to_pylist():
                for fields, block in records_of(path):
                    kind = fields["warc-type"]
                    if kind not in ("response", "revisit"):
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                    stated = digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    if kind == "response":
                        digest = hashlib.sha256(payload).hexdigest()
                    intact = kind == "revisit" or (digest == stated and len(payload) == size)
                    row = (number(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, size, digest, number(fields.get("warc-refers-to")), intact)
                    rows.append((*row, payload if kind == "response" else None) if payloads else row)
                    held += 200 + (len(payload) if payloads else 0)
                    if held >= BATCH_BYTES:
                        yield made()
                        rows, held = [], 0
        if rows:
            yield made()

    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, schema)


def archive_pages(pages: DataFrame, folder: str, least: int = 100) -> DataFrame:
    """Write a WARC record for each page below ``folder``; returns the archives as (path, records, bytes).

    Of pages with equal payloads of at least ``least`` bytes, the one with the smallest
    ``page_id`` holds the payload and the others refer to it. A null html counts as
    empty. Pages without an id come last; rows that share the smallest id, or all have
    none, each hold their payload. Other columns are not stored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    read = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # Stored first: Spark then knows its size, and only shuffles the pages if it is too large to broadcast.
    repeated = read.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
    repeated.where("pages > 1 and first is not null").select("digest", "first").write.parquet(f"{folder}/repeated")
    first = spark.read.parquet(f"{folder}/repeated")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    marked = read.join(first, "digest", "left").withColumn("refers_to", refers_to)
    write_archives(marked, f"{folder}/archives", build_dictionary(read, date), date).write.parquet(f"{folder}/listing")
    remove_folder(spark, f"{folder}/repeated")
    return spark.read.parquet(f"{folder}/listing")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All ``pages`` as read back from the archives that this writes."""
    target = f"{job_dir(spark, 'archives', folder)}/{uuid.uuid4().hex}"
    found = read_archives(archive_pages(read_table(spark, folder, "pages"), target), payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")
