"""Archives written and read back, against plain Python. All pages are made up."""

import glob
import hashlib
import random

import pytest
import zstandard

from tillroll.llm import jobs, warc
from tillroll.session import scratch_dir

SCHEMA = "page_id long, url string, html string, payload string, content string"


def invented_pages(count):
    random.seed(count)
    common = ["<p>" + word * 600 + "</p>" for word in ("one ", "twó ")]
    texts = [random.choice([None, "", "short", "é" * 500, "é" * 499, *common, str(i) * 400]) for i in range(count)]
    urls = ["http://example.com/a b", None, "", "http://x.example/é\r\nWARC-Type: revisit", "https://example.org/?a=1#b"]
    return [(i, random.choice(urls), text, "x", "y") for i, text in enumerate(texts)]


def expected(rows):
    texts = {i: (text or "").encode() for i, _, text, *_ in rows}
    original = {text: max(i for i in texts if texts[i] == text) for text in texts.values() if len(text) >= 1000}
    return {
        i: (len(text), hashlib.sha1(text).hexdigest(), "response" if original.get(text, i) == i else "revisit", None if original.get(text, i) == i else original[text])
        for i, text in texts.items()
    }


def test_pages_come_back_whole(spark):
    rows = invented_pages(200)
    folder = scratch_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), folder, archive_bytes=20_000)
    found = {int(r["page"]): r for r in warc.read_archives(spark, folder).collect()}
    told = {i: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"] and int(r["refers_to"])) for i, r in found.items()}
    assert told == expected(rows)
    for i, url, text, *_ in rows:
        source = found[int(found[i]["refers_to"])] if found[i]["refers_to"] else found[i]
        assert bytes(source["payload"]).decode() == (text or "")
        assert (found[i]["url"] is None) == (url is None) and "\n" not in (found[i]["url"] or "")
    files = glob.glob(folder.removeprefix("file:") + "/part-*")
    assert len(files) > 2
    for path in files:
        # Each record can be read by itself: its frame starts after an empty one.
        with open(path, "rb") as file:
            first, *frames, last = file.read().split(warc.EMPTY_FRAME.encode())
        dictionary = zstandard.ZstdCompressionDict(first[8:])
        alone = [zstandard.ZstdDecompressor(dict_data=dictionary).decompress(frame) for frame in frames]
        assert last == b"" and all(text.startswith(b"WARC/1.1\r\n") for text in alone)


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(None, "http://example.com/", "x" * 2000), (None, None, "x" * 2000)], [(5, "u", "z" * 3_000_000), (5, "u", "z" * 3_000_000), (4, "v", "z" * 3_000_000)]])
def test_few_repeated_and_long_pages(spark, rows):
    folder = scratch_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = warc.read_archives(spark, folder, with_payload=False).collect()
    assert sorted((r["page"] or "", r["payload_bytes"]) for r in found) == sorted((str(i or ""), len(text or "")) for i, _, text in rows)
    assert [r["refers_to"] for r in found if r["record_type"] == "revisit"] == ["5"] * sum(i == 4 for i, *_ in rows)


def test_a_damaged_record_is_an_error():
    text = warc.record("7", None, b"hello", None, "2024-01-01T00:00:00Z")
    pages = [warc.page_of(*r, True) for r in warc.read_records(zstandard.compress(text))]
    assert pages[0]["payload"] == b"hello" and pages[0]["page"] == "7"
    for broken in (text.replace(b"hello", b"jello"), text[:-6], b"no record"):
        with pytest.raises(ValueError):
            [warc.page_of(*r, True) for r in warc.read_records(zstandard.compress(broken))]


def test_archive_report_equals_its_sql(spark, data_root):
    import duckdb

    folder = f"{data_root}/sf0.001"
    found = jobs.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    tables = duckdb.connect()
    tables.sql(f"CREATE VIEW pages AS FROM '{folder}/pages.parquet'")
    assert sorted(map(tuple, found.collect())) == sorted(tables.sql(warc.PAGE_ARCHIVE_SQL).fetchall())
