"""Write web captures as WARC archives and assemble captures from archives.

A capture is a transaction of up to three records: the request, the response (or, for
a payload already stored, a revisit that refers to it) and metadata. The records name
each other in ``WARC-Concurrent-To``.

Spark's text writer and reader move the archives: a record is a row, and the blank lines
that end it are the row separator. So archives can lie in any storage that Spark reaches,
and lost tasks are repeated. A payload may hold the separator itself; the reader joins
such pieces again by the record's ``Content-Length``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are stored again instead of referring to the first copy.
MIN_REVISIT_BYTES = 100
_END = "\r\n\r\n"
_NEXT = _END + "WARC/1."
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*lines: str | Column) -> Column:
    return F.concat(*[x if isinstance(x, Column) else F.lit(x) for x in lines])


def record_id(kind: str, page_id: Column) -> Column:
    return F.concat(F.lit(f"<urn:capture:{kind}:"), page_id.cast("string"), F.lit(">"))


def _header(kind: str | Column, id_kind: str, page: Column, url: Column, date: str, extra: Column, block: Column) -> Column:
    return _lines("WARC/1.1\r\nWARC-Type: ", kind if isinstance(kind, Column) else F.lit(kind),
                  "\r\nWARC-Record-ID: ", record_id(id_kind, page), "\r\nWARC-Target-URI: ", url,
                  f"\r\nWARC-Date: {date}", extra, "\r\nContent-Length: ", F.octet_length(block).cast("string"), _END, block)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped archives to the new folder ``path``.

    Of payloads that are equal and not short, the one with the smallest page id is stored
    and the others become revisits. A null payload is an empty one. Line breaks in a url
    are written as spaces. Rows with a null page id cannot be named and are left out.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.where("page_id is not null").select(
        "page_id", F.translate(F.coalesce("url", F.lit("")), "\r\n", "  ").alias("url"), payload.alias("html"),
        F.octet_length(payload).alias("size"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    first = (rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("times"))
             .where("times > 1").select("digest", "first"))
    # The payload of a revisit is dropped before anything is shuffled or written again.
    rows = rows.join(first, "digest", "left").withColumn("again", F.col("first") < F.col("page_id"))
    page, url = F.col("page_id"), F.col("url")
    stored = F.when(F.col("again"), F.lit("")).otherwise(F.col("html"))
    answer = _lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", F.col("size").cast("string"), _END, stored)
    refers = F.when(F.col("again"), _lines("\r\nWARC-Profile: ", _REVISIT_PROFILE, "\r\nWARC-Refers-To: ", record_id("response", F.col("first")))).otherwise("")
    linked = _lines("\r\nWARC-Concurrent-To: ", record_id("response", page))
    records = F.array(
        _header("request", "request", page, url, date, linked, _lines("GET ", url, " HTTP/1.1", _END)),
        _header(F.when(F.col("again"), "revisit").otherwise("response"), "response", page, url, date,
                _lines("\r\nWARC-Payload-Digest: sha256:", F.col("digest"), refers), answer),
        _header("metadata", "metadata", page, url, date, linked, _lines("charset: utf-8\r\n")))
    rows.select(F.explode(records).alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(path)


_FIELD = re.compile(rb"(?m)^([A-Za-z-]+):[ \t]*(.*?)\r?$")
_COLUMNS = ("record_id string, record_type string, url string, concurrent_to string, refers_to string, digest string, "
            "payload_bytes long, block binary")


def _parse(header: bytes, block: bytes, with_block: bool) -> dict:
    fields = {k.lower(): v.decode("utf-8", "replace") for k, v in _FIELD.findall(header)}
    kind, digest, size = fields.get(b"warc-type"), fields.get(b"warc-payload-digest", ""), len(block)
    http, _, payload = block.partition(b"\r\n\r\n")
    if kind == "response":
        digest, size = sha256(payload).hexdigest(), len(payload)
    elif kind == "revisit":
        digest = digest.removeprefix("sha256:")
        size = int(next((v for k, v in _FIELD.findall(http) if k.lower() == b"content-length"), b"0"))
    return {"record_id": fields.get(b"warc-record-id"), "record_type": kind, "url": fields.get(b"warc-target-uri"),
            "concurrent_to": fields.get(b"warc-concurrent-to"), "refers_to": fields.get(b"warc-refers-to"),
            "digest": digest, "payload_bytes": size, "block": block if with_block else None}


def read_records(spark: SparkSession, path: str, with_block: bool = True) -> DataFrame:
    """One row for each record of the gzipped archives under ``path``.

    ``digest`` and ``payload_bytes`` of a response are computed from its payload; those of a
    revisit are as recorded. A record that is cut off at the end of its archive is left out.
    """
    pieces = spark.read.option("lineSep", _NEXT).text(path).select(
        F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"))

    def join_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, held, header, missing = None, [], b"", 0
        for batch in batches:
            found = []
            for piece, of_file in zip(batch["piece"], batch["file"]):
                if of_file != file:
                    file, held, missing = of_file, [], 0
                if held:
                    piece = _NEXT.encode() + piece
                while piece is not None:
                    if not held:
                        header = piece.partition(b"\r\n\r\n")[0]
                        size = int(next((v for k, v in _FIELD.findall(header) if k.lower() == b"content-length"), b"0"))
                        missing = len(header) + 4 + size
                    held.append(piece)
                    missing -= len(piece)
                    if missing > 0:
                        break
                    whole = b"".join(held)
                    end = len(whole) + missing
                    found.append(_parse(header, whole[len(header) + 4:end], with_block))
                    # Spark's reader can overlook a separator that lies across two of its buffers.
                    held, piece = [], whole[end + len(_NEXT):] if whole.startswith(_NEXT.encode(), end) else None
            yield pd.DataFrame(found, columns=[c.split()[0] for c in _COLUMNS.split(", ")])

    return pieces.mapInPandas(join_pieces, _COLUMNS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each response or revisit: ``response``, ``request`` and ``metadata``.

    Requests and metadata meet the record that they are concurrent to in one shuffle, so the
    archives are read once. A capture without one has null there. If several name the same
    response, the one with the smallest record id is taken. Repeated records count once.
    """
    answers = F.col("record_type").isin("response", "revisit")
    record = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    captures = records.where(answers | F.col("record_type").isin("request", "metadata")).groupBy(
        F.when(answers, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("of")).agg(
        F.min(F.when(answers, record)).alias("response"),
        *[F.min(F.when(F.col("record_type") == kind, record)).alias(kind) for kind in ("request", "metadata")])
    return captures.where("response is not null").drop("of")
