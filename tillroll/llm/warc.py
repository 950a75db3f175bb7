"""Web archives compressed record by record with a shared Zstandard dictionary.

Pages of one site or template have much in common. A dictionary learned from
them lets each record be compressed by itself and still be small, so that any
one can be read without the others. An archive starts with its dictionary in a
skippable frame, followed by one frame per record.

Spark's own text writer writes the files, so they may lie in any storage that
Spark reaches, and lost tasks leave no half-written archives. It needs a
separator between rows; ours is an empty skippable frame, which every decoder
passes over. A payload that occurs again is not stored again: those records are
revisits, which name the record that holds it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import write_intermediate

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"
RECORD_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGE_ARCHIVE_SQL = """
WITH p AS (
  SELECT page_id, coalesce(html, '') AS payload FROM pages
), o AS (
  SELECT payload, max(page_id) AS original FROM p WHERE strlen(payload) >= 1000 GROUP BY payload
)
SELECT page_id, strlen(p.payload) AS payload_bytes, sha1(p.payload) AS payload_digest,
       CASE WHEN original <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN original <> page_id THEN original END AS refers_to
FROM p LEFT JOIN o ON o.payload = p.payload
"""


def record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, captured: str) -> bytes:
    """One WARC record of a web page: the payload itself, or a revisit that refers to another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{RECORD_URN}{quote(page or '', safe='')}>"), ("WARC-Date", captured),
        ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response"),
    ]
    if url is not None:
        headers.append(("WARC-Target-URI", quote(url.encode("utf-8", "replace"), safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<{RECORD_URN}{quote(refers_to, safe='')}>"), ("WARC-Profile", REVISIT_PROFILE)]
        payload = b""
    headers.append(("Content-Length", str(len(http) + len(payload))))
    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return f"WARC/1.1\r\n{head}\r\n".encode() + http + payload + b"\r\n\r\n"


def learn_dictionary(records: list[bytes], size: int) -> bytes:
    """A dictionary of common passages; too few records for that serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-size:]


def archive_frames(batches: Iterator[pd.DataFrame], dictionary: bytes, captured: str) -> Iterator[pd.DataFrame]:
    """Frames of one archive from batches of page, url, payload and refers_to."""
    compressor, started = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True), False
    for batch in batches:
        frames = [] if started else [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        started = True
        for page, url, payload, refers_to in batch[["page", "url", "payload", "refers_to"]].itertuples(index=False):
            frames.append(compressor.compress(record(page, url, payload, refers_to, captured)))
        yield pd.DataFrame({"frame": frames})


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC headers and block of every record of an archive, with or without a dictionary."""
    dictionary = None
    if len(archive) >= 8 and struct.unpack_from("<I", archive)[0] == DICTIONARY_MAGIC:
        end = 8 + struct.unpack_from("<I", archive, 4)[0]
        content = archive[8:end]
        if content[:4] == zstandard.FRAME_HEADER:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    stream = io.BufferedReader(decompressor.stream_reader(archive, read_across_frames=True), 1 << 20)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while (line := stream.readline().strip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if len(block) != int(headers["content-length"]) or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def page_of(headers: dict[str, str], block: bytes, with_payload: bool) -> dict:
    """What a record says about its page; a payload that does not fit its digest is an error."""
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = headers["warc-type"] == "revisit"
    if not revisit and (len(payload), hashlib.sha1(payload).hexdigest()) != (length, digest):
        raise ValueError(f"record {headers['warc-record-id']} does not fit its digest")
    named = lambda header: unquote(headers[header].strip("<>").removeprefix(RECORD_URN)) or None if header in headers else None
    return {
        "page": named("warc-record-id"), "url": headers.get("warc-target-uri"), "record_type": headers["warc-type"],
        "refers_to": named("warc-refers-to"), "payload_bytes": length, "payload_digest": digest,
        "payload": payload if with_payload and not revisit else None,
    }


def _payload(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages (``page``, ``content``) whose payload another page's record holds, and that page (``refers_to``)."""
    original = (
        pages.where(F.octet_length("payload") >= least_bytes).groupBy("content")
        .agg(F.max("page").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )
    return (
        pages.select("page", "content").distinct().join(original.drop("copies"), "content")
        .where(F.col("page") != F.col("refers_to"))
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 1000,
    archive_bytes: int = 64 << 20,
    dictionary_bytes: int = 64 << 10,
    sampled_records: int = 1000,
    captured: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    text_column: str = "html",
) -> None:
    """Write every page as a WARC record into new archives in ``folder``.

    Of pages with equal texts of at least ``least_bytes`` bytes, the one with
    the largest id is stored; the others refer to it. Archives hold about
    ``archive_bytes`` of text each, in the order of ids. The dictionary is
    learned from a passage of each of about ``sampled_records`` pages (never
    more), chosen by a hash; it affects sizes only. Null texts are written as empty ones, pages
    without an id are always stored, and a page that occurs twice gets two
    records. An empty table gives archives without records. Other columns are
    not read.
    """
    payload = _payload(F.col(text_column))
    pages = pages.select(
        F.col(id_column).alias("page"), F.col(url_column).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("content")
    )
    again = write_intermediate(revisits(pages, least_bytes), "archive-revisits")
    passage = 16 * dictionary_bytes // 100
    place = F.pmod(F.xxhash64("page", "content"), F.greatest(F.lit(1), F.octet_length("payload") - passage)).cast("int")
    total, count = pages.agg(F.sum(F.octet_length("payload")), F.count(F.lit(1))).first()
    chance = F.shiftrightunsigned(F.xxhash64("content", "page"), 11) / F.lit(float(1 << 53))
    sample = (
        pages.where(chance * count < sampled_records).limit(sampled_records)
        .select("page", "url", F.substring("payload", place + 1, F.lit(passage)).alias("payload")).toPandas()
    )
    when = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = learn_dictionary(
        [record(str(p), u, bytes(x), None, when) for p, u, x in sample.itertuples(index=False)], dictionary_bytes
    )
    archives = -(-(total or 0) // archive_bytes) or 1
    # Dealt alike, both sides are joined without another shuffle of the texts.
    rows = (
        pages.repartition(archives, "page", "content")
        .join(again.repartition(archives, "page", "content").hint("merge"), ["page", "content"], "left")
        .select(F.col("page").cast("string").alias("page"), "url", "payload", F.col("refers_to").cast("string").alias("refers_to"))
    )
    frames = rows.mapInPandas(lambda batches: archive_frames(batches, dictionary, when), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(folder)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records of all archives in a folder, whatever wrote them.

    Returns page and refers_to (as text), url, record_type, payload_bytes and
    payload_digest (SHA-1 in hexadecimal digits) of the whole payload, and the
    payload, which revisits do not hold. A damaged record is an error.
    """

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                found, held = [], 0
                for headers, block in read_records(archive):
                    found.append(page_of(headers, block, with_payload))
                    held += len(block) if with_payload else 100
                    if held > 1 << 24:
                        yield pd.DataFrame(found)
                        found, held = [], 0
                if found:
                    yield pd.DataFrame(found)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInPandas(
        parsed,
        "page string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary",
    )
