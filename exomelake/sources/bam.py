"""BAM files as alignment records.

A BAM file is a series of small gzip members (BGZF blocks) holding a header and
records of any length. Tasks share a large file by byte ranges: each finds the first
block in its range and there the first record, reads all records that start in its
range, and tells where the next one starts. That has to be where the next task began.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exomelake.functions.columns import sample_in_path
from exomelake.sources.files import TASK_FOLDERS, file_system, spread_ranges, task_count

# SAM specification codes: CIGAR operations by their 4-bit code, and the
# 4-bit base codes of packed sequences.
CIGAR_OPS = "MIDNSHP=X"
SEQ_CODES = "=ACMGRSVTWYHKDBN"
# Letters of packed bases by hexadecimal digit, and of qualities.
HEX_BASES = bytes.maketrans(b"0123456789abcdef", SEQ_CODES.encode())
QUAL_LETTERS = "".join(chr(q + 33) for q in range(256))
BATCH_RECORDS = 20_000

BAM_SCHEMA = (
    "source string, sample_id string, qname string, flag int, rname string, pos long, mapq int, cigar string,"
    " rnext string, pnext long, tlen int, seq string, qual string, read_group string"
)

#: Reference, position, lengths and flags at the start of each record.
FIXED = "<iiBBHHHiiii"
BLOCK_START = b"\x1f\x8b\x08\x04"
SPLITS = (
    "path string, source string, sample_id string, start long, stop long, blocked boolean,"
    " block long, offset long, next_block long, next_offset long"
)
SPLIT_COLUMNS = [c.split()[0] for c in SPLITS.split(",")]


def _read_exact(fh, n: int) -> bytes:
    data = fh.read(n)
    if len(data) != n:
        raise EOFError
    return data


def _aux_read_group(aux: bytes) -> str | None:
    """The ``RG:Z`` tag value among a record's auxiliary fields."""
    sizes = {"A": 1, "c": 1, "C": 1, "s": 2, "S": 2, "i": 4, "I": 4, "f": 4}
    i = 0
    while i + 3 <= len(aux):
        tag = aux[i : i + 2].decode("ascii", "replace")
        typ = chr(aux[i + 2])
        i += 3
        if typ in ("Z", "H"):
            end = aux.index(b"\0", i)
            if tag == "RG" and typ == "Z":
                return aux[i:end].decode("utf-8", "replace")
            i = end + 1
        elif typ == "B":
            sub = chr(aux[i])
            (count,) = struct.unpack_from("<i", aux, i + 1)
            i += 5 + count * sizes[sub]
        elif typ in sizes:
            i += sizes[typ]
        else:
            break
    return None


def read_header(fh, source: str) -> list[str]:
    """Contig names from the start of a decompressed BAM stream, which then stands at the first record."""
    if _read_exact(fh, 4) != b"BAM\1":
        raise ValueError(f"{source}: not a BAM file")
    (l_text,) = struct.unpack("<i", _read_exact(fh, 4))
    _read_exact(fh, l_text)
    (n_ref,) = struct.unpack("<i", _read_exact(fh, 4))
    refs = []
    for _ in range(n_ref):
        (l_name,) = struct.unpack("<i", _read_exact(fh, 4))
        refs.append(_read_exact(fh, l_name).rstrip(b"\0").decode())
        _read_exact(fh, 4)
    return refs


def decode_record(rec: bytes, refs: list[str], source: str, sample_id: str | None) -> tuple:
    """One alignment row from a record's bytes, without its length."""
    ref_id, pos, l_name, mapq, _bin, n_cig, flag, l_seq, next_id, next_pos, tlen = struct.unpack_from(FIXED, rec, 0)
    o = 32
    qname = rec[o : o + l_name].rstrip(b"\0").decode("utf-8", "replace")
    o += l_name
    ops = struct.unpack_from(f"<{n_cig}I", rec, o)
    o += 4 * n_cig
    cigar = "".join(f"{v >> 4}{CIGAR_OPS[v & 0xF]}" for v in ops) or None
    packed = rec[o : o + (l_seq + 1) // 2]
    o += (l_seq + 1) // 2
    seq = packed.hex().encode().translate(HEX_BASES).decode()[:l_seq] or None
    quals = rec[o : o + l_seq]
    o += l_seq
    qual = None if l_seq == 0 or quals[:1] == b"\xff" else quals.decode("latin-1").translate(QUAL_LETTERS)
    rname = refs[ref_id] if 0 <= ref_id < len(refs) else None
    if next_id < 0:
        rnext = None
    elif next_id == ref_id:
        rnext = "="
    else:
        rnext = refs[next_id] if next_id < len(refs) else None
    return (
        source, sample_id, qname, flag, rname, pos + 1 if pos >= 0 else None, mapq, cigar,
        rnext, next_pos + 1 if next_pos >= 0 else None, tlen, seq, qual, _aux_read_group(rec[o:]),
    )


def stream_records(fh) -> Iterator[bytes]:
    """The records of a decompressed stream, without their lengths."""
    while len(head := fh.read(4)) == 4:
        yield _read_exact(fh, struct.unpack("<i", head)[0])


def block_size(head: bytes) -> int | None:
    """Compressed size of the BGZF block that starts with ``head``; None if none does."""
    if head[:4] != BLOCK_START or len(head) < 18:
        return None
    extra = head[12 : 12 + struct.unpack_from("<H", head, 10)[0]]
    while len(extra) >= 6:
        (size,) = struct.unpack_from("<H", extra, 2)
        if extra[:2] == b"BC" and size == 2:
            return struct.unpack_from("<H", extra, 4)[0] + 1
        extra = extra[4 + size :]
    return None


class Blocks:
    """Records of a BGZF file from any block on. A place is (block's position in the file, offset in its data)."""

    def __init__(self, fh, block: int, offset: int = 0):
        self.fh, self.next, self.data, self.at = fh, block, b"", 0
        self.edges: list[tuple[int, int]] = []
        if offset:
            self.fill(offset)
            self.at = offset

    def fill(self, size: int) -> bool:
        """Have ``size`` bytes ahead; False at the end of the file."""
        while len(self.data) - self.at < size:
            self.fh.seek(self.next)
            compressed = self.fh.read(1 << 16)
            length = block_size(compressed)
            if length is None:
                return False
            self.edges = [(i - self.at, b) for i, b in self.edges[-1:]] if self.at == len(self.data) else [(i - self.at, b) for i, b in self.edges]
            self.data, self.at = self.data[self.at :], 0
            self.edges.append((len(self.data), self.next))
            self.data += zlib.decompress(compressed[:length], 31)
            self.next += length
        return True

    def place(self) -> tuple[int, int]:
        if not self.fill(1):
            return self.next, 0
        start, block = next((i, b) for i, b in reversed(self.edges) if i <= self.at)
        return block, self.at - start

    def records(self, stop: int) -> Iterator[bytes]:
        """Records that start in a block before ``stop``; the place is then that of the next one."""
        while self.place()[0] < stop and self.fill(4):
            (size,) = struct.unpack_from("<i", self.data, self.at)
            if size < 32 or not self.fill(4 + size):
                raise EOFError(f"no whole record at {self.place()}")
            self.at += 4 + size
            yield self.data[self.at - size : self.at]


def looks_like_record(data: bytes, at: int, refs: int) -> int:
    """Length of what may be a record at ``at``, or 0."""
    if len(data) < at + 36:
        return 0
    size, ref_id, pos, l_name, _mapq, _bin, n_cig, _flag, l_seq, next_id, next_pos, _tlen = struct.unpack_from("<i" + FIXED[1:], data, at)
    fits = -1 <= ref_id < refs and -1 <= next_id < refs and pos >= -1 and next_pos >= -1 and l_name > 0 and l_seq >= 0
    if not fits or size < 32 + l_name + 4 * n_cig + (l_seq + 1) // 2 + l_seq:
        return 0
    end = at + 36 + l_name - 1
    return 4 + size if end >= len(data) or data[end] == 0 else 0


def first_record(fh, start: int, refs: int) -> tuple[int, int]:
    """The likely place of the first record at or after byte ``start``: there, several in a row look like records."""
    fh.seek(start)
    near = fh.read(1 << 17)
    block = near.find(BLOCK_START)
    # Compressed data can look like a block too, but not be followed by one.
    while block >= 0 and not ((size := block_size(near[block:])) and near[block + size : block + size + 4] in (BLOCK_START, b"")):
        block = near.find(BLOCK_START, block + 1)
    if block < 0:
        return start + len(near), 0
    blocks = Blocks(fh, start + block)
    blocks.fill(1 << 18)
    most, best = 0, len(blocks.data)
    for at in range(len(blocks.data)):
        end, seen = at, 0
        while seen < 10 and (size := looks_like_record(blocks.data, end, refs)):
            end, seen = end + size, seen + 1
        if seen > most:
            most, best = seen, at
        if seen == 10 or (seen and end == len(blocks.data)):
            break
    blocks.at = best
    return blocks.place()


def _header_of(fh, source: str) -> tuple[list[str], tuple[int, int]]:
    """Contig names, and the place of the first record, of a BGZF file."""
    blocks = Blocks(fh, 0)

    class Stream:
        def read(self, n: int) -> bytes:
            blocks.fill(n)
            blocks.at += n
            return blocks.data[blocks.at - n : blocks.at]

    return read_header(Stream(), source), blocks.place()


def _plan(split_bytes: int):
    def plan(batches):
        import pandas as pd

        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                fs, p = file_system(r.path)
                with fs.open_input_file(p) as fh:
                    size, blocked = fh.size(), block_size(fh.read(64)) is not None
                # Other gzip files have no blocks to start from.
                step = split_bytes if blocked else max(size, 1)
                rows += [(*r, at, min(at + step, size), blocked, None, None, None, None) for at in range(0, size, step)]
            yield pd.DataFrame(rows, columns=SPLIT_COLUMNS).astype(dict.fromkeys(SPLIT_COLUMNS[-4:], "Int64"))

    return plan


def _walk(batches):
    """Where each range's first record starts, unless that is known, and where the one after its last does."""
    for pdf in batches:
        places = []
        for r in pdf.itertuples(index=False):
            place = None if r.block is None or r.block != r.block else (int(r.block), int(r.offset))
            after = place
            if r.blocked:
                fs, p = file_system(r.path)
                with fs.open_input_file(p) as fh:
                    refs, first = _header_of(fh, r.source)
                    place = place or (first if r.start <= first[0] < r.stop or not r.start else max(first, first_record(fh, r.start, len(refs))))
                    blocks = Blocks(fh, *place)
                    # A wrong guess can lead to no record at all; it is put right below.
                    with suppress(EOFError, zlib.error):
                        for _ in blocks.records(r.stop):
                            pass
                    after = blocks.place()
            places.append((*(place or (0, 0)), *(after or (0, 0))))
        for name, values in zip(SPLIT_COLUMNS[-4:], zip(*places, strict=True), strict=True):
            pdf[name] = values
        yield pdf


def _decode(batches):
    import gzip

    import pandas as pd

    cols = [c.split()[0] for c in BAM_SCHEMA.split(", ")]
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            fs, p = file_system(r.path)
            with fs.open_input_file(p) as fh:
                if r.blocked:
                    refs, records = _header_of(fh, r.source)[0], Blocks(fh, int(r.block), int(r.offset)).records(r.stop)
                else:
                    stream = gzip.GzipFile(fileobj=fh)
                    refs, records = read_header(stream, r.source), stream_records(stream)
                while rows := [decode_record(rec, refs, r.source, r.sample_id) for rec in islice(records, BATCH_RECORDS)]:
                    yield pd.DataFrame(rows, columns=cols)


def read_bam(spark: SparkSession, paths: list[str] | DataFrame, split_bytes: int = 128 << 20) -> DataFrame:
    """Alignment records of BAM files; tasks share files of more than ``split_bytes``.

    ``source`` is the file path and ``sample_id`` the sample folder in it
    (``.../<sample>/wes/...``), else the file name up to its first dot; a DataFrame of
    ``path``, ``source`` and ``sample_id`` can name them differently.
    """
    from exomelake.session import ship_package, work_dir

    ship_package(spark)
    work_dir(spark, "bam")
    files = paths
    if not isinstance(paths, DataFrame):
        files = spark.createDataFrame([(p, p) for p in paths], "path string, source string")
        name_sample = F.substring_index(F.substring_index("path", "/", -1), ".", 1)
        files = files.withColumn("sample_id", F.coalesce(sample_in_path("path"), name_sample))
    files = files.select("path", "source", "sample_id")
    count = files.count()
    splits = files.repartition(task_count(spark, count, count // TASK_FOLDERS), "path").mapInPandas(_plan(split_bytes), SPLITS).checkpoint()
    splits = spread_ranges(splits).mapInPandas(_walk, SPLITS).checkpoint()
    before = Window.partitionBy("path").orderBy("start")
    while True:
        # A range has to begin where the one before ended. If a guess was wrong, it begins there anew;
        # ranges after it are judged once it is right.
        known = splits.select("*", F.lag("next_block").over(before).alias("b"), F.lag("next_offset").over(before).alias("o"))
        known = known.withColumn("wrong", F.col("b").isNotNull() & ((F.col("b") != F.col("block")) | (F.col("o") != F.col("offset"))))
        if known.where("wrong").isEmpty():
            return spread_ranges(splits).mapInPandas(_decode, BAM_SCHEMA)
        anew = F.col("wrong") & ~F.lag("wrong", 1, False).over(before)
        fixed = known.withColumn("anew", anew).withColumns({c: F.when(F.col("anew"), F.col(k)).otherwise(F.col(c)) for c, k in (("block", "b"), ("offset", "o"))})
        splits = spread_ranges(fixed.select(*SPLIT_COLUMNS)).mapInPandas(_walk, SPLITS).checkpoint()
