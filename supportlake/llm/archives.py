"""Web archives in the WARC format: writing captures, and assembling them from their records."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.0\r\n"
LEAST_BYTES = 100
_MARK = "WARC/1."
_RECORDS = ("record_id string, type string, concurrent_to string, refers_to string, uri string, digest string, "
            "page_id long, bytes long, sha256 string, payload binary")


def _urn(*parts: Column) -> Column:
    """A record id that follows from ``parts``, so a task that runs again writes the same."""
    digest = F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("null")) for p in parts]))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: str | Column, record_id: Column, fields: dict[str, Column], block: Column) -> Column:
    """One record without the blank lines that end it; null fields are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields.items()]
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(F.lit(f"{VERSION}WARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), record_id, F.lit("\r\n"), *lines,
                    F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_captures(pages: DataFrame, folder: str) -> None:
    """Archive ``page_id, url, html`` as gzipped WARC files in the new ``folder``.

    Each page gives three records: its response, the request for it, and
    metadata with its ``page_id``; the latter two name the first as concurrent.
    Of pages with equal payloads of at least ``LEAST_BYTES`` bytes the one with
    the smallest ``page_id`` is stored and the others revisit it. A null ``html``
    is an empty payload. Rows that are equal throughout are a capture each.

    Pages meet only their own row in a table of revisits, so a page that is found
    under many addresses is never in one place.
    """
    rows = pages.select("page_id", F.regexp_replace("url", r"\s", "%20").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256)).withColumn("id", _urn(F.col("page_id"), F.col("url"), F.col("digest")))
    keys = rows.where(F.octet_length("html") >= LEAST_BYTES).select("digest", "id", F.coalesce("page_id", F.lit(2**63 - 1)).alias("page"))
    first = (keys.groupBy("digest").agg(F.min(F.struct("page", "id")).alias("first"), F.count("*").alias("n")).where("n > 1")
             .select("digest", F.col("first.id").alias("first")))
    revisits = keys.select("digest", "id").distinct().join(first, "digest").select("id", "first")
    rows = (rows.groupBy("id").agg(*[F.first(c).alias(c) for c in ("page_id", "url", "html", "digest")], F.count("*").alias("n"))
            .join(revisits, "id", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
            .withColumn("id", F.when(F.col("copy") == 1, F.col("id")).otherwise(_urn(F.col("id"), F.col("copy"))))
            .withColumn("first", F.when(F.col("first") != F.col("id"), F.col("first"))))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"),
                    F.when(F.col("first").isNull(), F.col("html")).otherwise(""))
    place = F.regexp_extract("url", r"^[^:]*://([^/?#]*)([^#]*)", 1), F.regexp_extract("url", r"^[^:]*://([^/?#]*)([^#]*)", 2)
    request = F.concat(F.lit("GET "), F.coalesce(F.when(place[1] != "", place[1]), F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "),
                       F.coalesce(place[0], F.lit("")), F.lit("\r\n\r\n"))
    about = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))
    to = {"WARC-Target-URI": F.col("url"), "WARC-Concurrent-To": F.col("id")}
    records = F.array(
        _record(F.when(F.col("first").isNull(), "response").otherwise("revisit"), F.col("id"),
                {"WARC-Target-URI": F.col("url"), "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
                 "WARC-Refers-To": F.col("first")}, head),
        _record("request", _urn(F.col("id"), F.lit("request")), to, request),
        _record("metadata", _urn(F.col("id"), F.lit("metadata")), to, about))
    (rows.select(F.explode(records).alias("value")).write.option("compression", "gzip")
     .option("lineSep", "\r\n\r\n").text(folder))


def _parse(record: bytes) -> tuple[dict[str, str], bytes] | None:
    """Fields and block of a record; None if more of it is to come."""
    head, blank, block = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode(errors="replace").split("\r\n"))}
    size = int(fields.get("content-length") or 0)
    return (fields, block[:size]) if blank and len(block) >= size else None


def _parse_batches(payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pieces between version marks become records. A payload may hold such a mark itself: then pieces are joined."""
    schema = pa.schema([*[(name, pa.string()) for name in ("record_id", "type", "concurrent_to", "refers_to", "uri", "digest")],
                        ("page_id", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = b""
        for batch in batches:
            rows = []
            for piece in batch.column(0):
                if not rest and not re.match(rb"\d+\r\n", piece.as_py()):
                    continue
                rest = rest + _MARK.encode() + piece.as_py() if rest else piece.as_py()
                parsed = _parse(rest)
                if parsed is None:
                    continue
                (fields, block), rest = parsed, b""
                kind = fields.get("warc-type")
                answer = kind in ("response", "revisit")
                payload = block.partition(b"\r\n\r\n")[2] if answer else block
                about = block.partition(b"page-id:")[2].strip() if kind == "metadata" else b""
                rows.append((fields.get("warc-record-id"), kind, fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
                             fields.get("warc-target-uri"), fields.get("warc-payload-digest"), int(about) if about else None,
                             len(payload), hashlib.sha256(payload).hexdigest(), payload if payloads or not answer else None))
            columns = zip(*rows, strict=True) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return run


def read_captures(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One nested row per capture of the gzipped WARC files (version 1.0 or 1.1) in ``folder``.

    Returns ``record_id, page_id, uri, response, request, metadata``. Records are
    brought together by the id that they name as concurrent; a record that names
    none starts a capture. ``response`` is a struct of ``type`` (response or
    revisit), ``refers_to``, ``payload_digest``, ``payload_bytes`` and
    ``payload``; a capture may lack any of its records. Files are read as a
    stream of records, so memory is bounded by the longest record. Payloads are
    measured as they are read; without ``payloads`` they go no further and are null.
    """
    records = (spark.read.option("lineSep", _MARK).text(folder).select(F.col("value").cast("binary"))
               .mapInArrow(_parse_batches(payloads), _RECORDS))
    answer = F.col("type").isin("response", "revisit")

    def of(kind: Column, value: Column) -> Column:
        return F.max(F.when(kind, value))

    captures = (records.where(answer | F.col("type").isin("request", "metadata"))
                .withColumn("capture", F.coalesce("concurrent_to", "record_id"))
                .groupBy("capture").agg(
        F.max("page_id").alias("page_id"), F.max("uri").alias("uri"), of(answer, F.col("type")).alias("type"),
        F.max("refers_to").alias("refers_to"), of(answer, F.regexp_replace("digest", "^sha256:", "")).alias("named"),
        of(answer, F.col("sha256")).alias("sha256"), of(answer, F.col("bytes")).alias("bytes"),
        of(answer, F.col("payload")).alias("payload"), of(F.col("type") == "request", F.col("payload")).alias("request"),
        of(F.col("type") == "metadata", F.col("payload")).alias("metadata")))
    return captures.select(
        F.col("capture").alias("record_id"), "page_id", "uri",
        F.when(F.col("type").isNotNull(), F.struct(
            "type", "refers_to", F.when(F.col("type") == "revisit", F.col("named")).otherwise(F.col("sha256"))
            .alias("payload_digest"), F.col("bytes").alias("payload_bytes"), "payload")).alias("response"),
        "request", "metadata")


def payload_report(captures: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of each capture's full payload.

    A revisit has no payload of its own: its size is that of the response it refers to.
    """
    rows = captures.select("record_id", "page_id", "response.type", "response.refers_to", "response.payload_digest",
                           "response.payload_bytes")
    stored = rows.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first"),
                         F.col("payload_bytes").alias("first_bytes"))
    revisits = rows.where("type = 'revisit'").join(stored, "refers_to", "left").select(
        "page_id", F.col("first_bytes").alias("payload_bytes"), "payload_digest", F.col("type").alias("record_type"),
        F.col("first").alias("refers_to"))
    return rows.where("type = 'response'").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to")).unionByName(revisits)
