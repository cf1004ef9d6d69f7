"""Web archives written and read as chunks.

A page is written as a WARC response record whose HTTP body uses chunked
transfer coding.  Every chunk is then a row of its own, both when Spark's
text writer stores it and when the archive is read back, and no step holds a
whole record.  Pages that repeat an earlier payload are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from avitrend.session import materialize

#: Payload bytes in a chunk.
CHUNK_BYTES = 1 << 20

LINE = "\r\n"
RESPONSE_HEAD = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Transfer-Encoding: chunked{LINE}{LINE}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = ("page_id long, record_type string, refers_to long, chunk long, is_last boolean, "
                "payload_bytes long, payload_digest string, data binary")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of a binary column in upper-case base32."""
    digest = F.sha1(payload)
    fours = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*fours)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES,
                  captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page row (page_id, url, html) to gzipped WARC files.

    Of the pages with equal payloads of ``least_bytes`` or more, the one with
    the smallest page_id is a response and the others revisit it.  A null html
    is an empty payload.  Rows that repeat the smallest page_id are responses
    too, and so are pages without an id whose payload no page with an id has.
    """
    html = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("size"), base32_sha1(F.col("payload")).alias("digest"))
    # Hot payloads meet only as small rows here, and from stored tables, so that Spark can split them.
    small = materialize(html.where(F.col("size") >= least_bytes).select("page_id", "digest"), "page-digests")
    first = materialize(small.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"), "first-pages")
    known = (small.join(first, "digest").where("first != page_id or page_id is null")
             .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "first").distinct())
    records = html.join(known, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")

    def uri(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    size, revisits = F.col("size"), F.col("first").isNotNull()
    full, rest = F.floor(size / chunk_bytes), size % chunk_bytes
    framed = (full * (len(f"{chunk_bytes:x}") + chunk_bytes + 4)
              + F.when(rest > 0, F.length(F.hex(rest)) + rest + 4).otherwise(0) + len(RESPONSE_HEAD) + 5)
    revisit_head = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Length: "), size.cast("string"), F.lit(LINE * 2))
    head = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(revisits, "revisit").otherwise("response"),
        F.lit(f"{LINE}WARC-Record-ID: "), uri("page_id"),
        F.lit(f"{LINE}WARC-Date: {captured_at}{LINE}WARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A"),
        F.lit(f"{LINE}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisits, F.concat(F.lit(f"{LINE}WARC-Profile: {REVISIT_PROFILE}{LINE}WARC-Refers-To: "), uri("first")))
        .otherwise(""),
        F.lit(f"{LINE}Content-Type: application/http;msgtype=response{LINE}Content-Length: "),
        F.when(revisits, F.length(revisit_head)).otherwise(framed).cast("string"), F.lit(LINE * 2))
    # The writer ends each row with one more line end.
    chunks = F.ceil(size / chunk_bytes)
    n = F.col("_n")
    piece = F.expr(f"substring(payload, cast((_n - 1) * {chunk_bytes} + 1 as int), {chunk_bytes})")
    value = (F.when(revisits, F.concat(head, revisit_head, F.lit(LINE)).cast("binary"))
             .when(n == 0, F.concat(head, F.lit(RESPONSE_HEAD[:-len(LINE)])).cast("binary"))
             .when(n > chunks, F.lit(f"0{LINE * 3}").cast("binary"))
             .otherwise(F.concat(F.concat(F.hex(F.octet_length(piece)), F.lit(LINE)).cast("binary"), piece)))
    (records.withColumn("_n", F.explode(F.sequence(F.lit(0).cast("long"), F.when(revisits, 0).otherwise(chunks + 1).cast("long"))))
     .select(value.cast("string").alias("value"))
     .write.option("lineSep", LINE).option("compression", "gzip").mode("errorifexists").text(path))


def _page(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _records(lines: Iterator[bytes], with_data: bool) -> Iterator[tuple]:
    """The chunk rows of the records in the lines of whole archives."""
    end = LINE.encode()

    def fields() -> dict[str, str]:
        found = {}
        while line := next(lines):
            name, _, value = line.decode().partition(": ")
            found[name.lower()] = value
        return found

    for line in lines:
        if line != b"WARC/1.1":
            continue
        warc = fields()
        next(lines)
        http = fields()
        page, kind = _page(warc["warc-record-id"]), warc["warc-type"]
        if kind == "revisit":
            yield (page, kind, _page(warc["warc-refers-to"]), 0, True, int(http["content-length"]),
                   warc["warc-payload-digest"].removeprefix("sha1:"), None)
            continue
        digest, total, chunk, waiting = hashlib.sha1(), 0, 0, None
        while size := int(next(lines), 16):
            if waiting:
                yield waiting
            parts = [next(lines)]
            length = len(parts[0])
            while length < size:
                parts.append(next(lines))
                length += len(parts[-1]) + len(end)
            data = end.join(parts)
            digest.update(data)
            total += size
            waiting = (page, kind, None, chunk, False, total,
                       base64.b32encode(digest.digest()).decode(), data if with_data else None)
            chunk += 1
        last = waiting or (page, kind, None, 0, False, 0, base64.b32encode(digest.digest()).decode(),
                           b"" if with_data else None)
        yield (*last[:4], True, *last[5:])


def _parse(with_data: bool):
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.binary())
        names = ("page_id", "record_type", "refers_to", "chunk", "is_last", "payload_bytes", "payload_digest", "data")
        rows, held = [], 0
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for row in _records((line for batch in batches for line in batch.column(0).to_pylist()), with_data):
            rows.append(row)
            held += len(row[-1] or b"") + 100
            if held > 8 << 20:
                yield batch_of()
                rows, held = [], 0
        if rows:
            yield batch_of()
    return parse


def read_archive(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """The records of a written archive as a table of chunks.

    One row per chunk: page_id, record_type, refers_to, chunk (from 0),
    is_last, payload_bytes and payload_digest of the payload up to and with
    this chunk, and its data.  An empty payload is one empty chunk; a revisit
    is one row without data that carries size and digest of the whole payload.
    Gzipped files are read from start to end by one task each.
    """
    return (spark.read.option("lineSep", LINE).text(path).select(F.col("value").cast("binary"))
            .mapInArrow(_parse(with_data), CHUNK_SCHEMA))
