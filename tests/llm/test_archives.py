"""Archives of small pages made up for the tests: round trips, revisits, and the format itself."""

from __future__ import annotations

import hashlib
import uuid

import pytest
import zstandard

from exomelake.llm import archives
from exomelake.session import work_dir

SCHEMA = "page_id long, url string, html string, digest string, first int"


@pytest.fixture
def folder(spark):
    return f"{work_dir(spark, 'archive-tests')}/{uuid.uuid4().hex}"


def test_pages_come_back_whole(spark, folder):
    same, short = "<p>" + "same é " * 30, "<p>short</p>"
    pages = [(i, f"http://h.x/{i}", f"<html><body class=story><h1>Title {i}</h1><p>Text number {i * 7} of the site</p></body></html>") for i in range(300)]
    pages += [(900, None, same), (901, "http://h.x/a b\r\nc", same), (902, "", short), (903, "u", short), (904, "u", None), (905, "u", ""), (906, "u", "x" * 3_000_000 + "\r\n\r\n")]
    pages += [(None, "u", same), (900, None, same)]
    listing = archives.archive_pages(spark.createDataFrame([(*p, "x", 1) for p in pages], SCHEMA).repartition(3), folder)
    assert sum(r.records for r in listing.collect()) == len(pages)
    found = archives.read_archives(listing).collect()
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        revisit = html == same and page_id != 900
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", 900 if revisit else None, None if revisit else data))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert all(r.intact for r in found) and {r.url for r in found if r.page_id == 901} == {"http://h.x/a%20b%0D%0Ac"}


def test_each_record_is_a_frame_of_its_own(spark, folder):
    pages = [(i, "http://h.x/", f"<p>Page {i} tells of {i * i}</p>" * 5, "", 0) for i in range(200)]
    path = archives.archive_pages(spark.createDataFrame(pages, SCHEMA).coalesce(1), folder).first().path
    with open(path.removeprefix("file:"), "rb") as f:
        data = f.read()
    assert data[:4] == archives.DICTIONARY_FRAME
    size = int.from_bytes(data[4:8], "little")
    words = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(data[8 : 8 + size]))
    at, kinds = 8 + size, []
    while at < len(data):
        frame = zstandard.ZstdDecompressor(dict_data=words).decompressobj()
        record = frame.decompress(data[at:])
        at = len(data) - len(frame.unused_data)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        kinds.append(record.split(b"\r\n")[1])
    assert kinds == [b"WARC-Type: warcinfo"] + [b"WARC-Type: response"] * 200


def test_large_archives_are_split_and_none_is_written_without_pages(spark, folder):
    pages = spark.createDataFrame([(i, "u", b"x" * 500, "d", None) for i in range(50)], "page_id long, url string, payload binary, digest string, refers_to long")
    archives.write_archives(pages.coalesce(1), folder, None, "2020-01-01T00:00:00Z", largest=2000).write.parquet(f"{folder}/listing")
    made = spark.read.parquet(f"{folder}/listing")
    assert made.count() > 3 and archives.read_archives(made).count() == 50
    none = archives.archive_pages(spark.createDataFrame([], SCHEMA), f"{folder}/none")
    assert none.count() == 0 and archives.read_archives(none).count() == 0
