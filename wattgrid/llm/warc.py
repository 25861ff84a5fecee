"""Web archives (WARC 1.1): writing pages, and reading them back whole.

Large pages are written in segments, and payloads in chunked transfer
framing, as crawlers deliver them. Reading groups continuation records by the
record they continue, orders them by segment number, checks the total length
and takes the framing off again.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.batches import one_row_per_id

END = "\r\n\r\n"
FILE_BYTES = 16 << 20
RECORDS = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
           "payload_bytes long, origin_id string, segment int, total_bytes long, block binary")


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  least_revisit: int = 100, segment_bytes: int = 1 << 15, chunk_bytes: int = 1 << 13,
                  date: datetime | None = None) -> None:
    """Write a record per page to the new folder ``path``.

    The payload is the page's ``html`` in UTF-8, empty for null. Of pages
    with equal payloads of at least ``least_revisit`` bytes, the one with the
    smallest id is stored; the others become revisit records that refer to
    it. Ids must be integers; of pages that repeat one, only that with the
    greatest URL, then payload, is written. Blocks of more than
    ``segment_bytes`` are split into continuation records. All records carry
    the same ``date``, by default the current time.
    """
    date = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                         F.coalesce(F.col(html), F.lit("")).alias("html"))
    pages = one_row_per_id(pages, "page_id")
    sums = pages.select("page_id", F.octet_length("html").alias("size"), F.sha2("html", 256).alias("digest"))
    large = sums.where(F.col("size") >= least_revisit)
    firsts = (large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("many"))
              .where("many > 1").select("digest", "first"))
    revisits = large.join(firsts, "digest").where("page_id <> first").select("page_id", "first")
    files = (sums.agg(F.sum("size")).first()[0] or 0) // FILE_BYTES + 1

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[bytes] = []
            for row in batch.to_pylist():
                out += _records(row["page_id"], row["url"], row["html"].encode(), row["first"], date,
                                segment_bytes, chunk_bytes)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    # A record ends with the separator that the text writer puts after each value.
    (pages.repartition(files, "page_id").join(revisits, "page_id", "left").mapInArrow(records, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", END).option("compression", "gzip").text(path))


def _records(page: int, url: str | None, payload: bytes, first: int | None, date: str, segment_bytes: int,
             chunk_bytes: int) -> list[bytes]:
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n".encode()
    fields = {"WARC-Type": "revisit" if first is not None else "response", "WARC-Record-ID": _urn(page),
              "WARC-Date": date, "Content-Type": "application/http; msgtype=response", "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest":
              f"sha256:{hashlib.sha256(payload).hexdigest()}", "WARC-Payload-Length": len(payload)}
    if first is not None:
        fields |= {"WARC-Refers-To": _urn(first), "WARC-Refers-To-Date": date,
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        return [_record(fields, head)]
    chunks = [payload[i:i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    block = head + b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"
    if len(block) <= segment_bytes:
        return [_record(fields, block)]
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    out = [_record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for k, part in enumerate(parts[1:], 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"{_urn(page)[:-1]}:{k}>", "WARC-Date": date,
                "WARC-Segment-Origin-ID": _urn(page), "WARC-Segment-Number": k}
        if k == len(parts):
            more["WARC-Segment-Total-Length"] = len(block)
        out.append(_record(more, part))
    return out


def _urn(page: int) -> str:
    return f"<urn:page:{page}>"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archive files in ``path``, plain or gzipped, segments put together.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload`` (binary, without transfer framing), ``payload_bytes``,
    ``payload_digest`` (SHA-256 in hex) and ``complete``. A revisit has the
    length and digest that it states, and no payload. A record with missing,
    repeated or too short segments, or broken framing, has ``complete``
    false and null for what can't be known. Each file is read by one task.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    found = files.mapInArrow(_parsed, RECORDS)
    whole = found.where("segment is null").withColumn("whole", F.lit(True))
    key = F.coalesce("origin_id", "record_id")
    parts = (found.where("segment is not null").groupBy(key.alias("record_id")).agg(
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
          for c in ("record_type", "url", "refers_to", "payload_digest", "payload_bytes")),
        F.max("total_bytes").alias("total_bytes"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts")))
    block = F.aggregate("parts.block", F.lit(b""), lambda a, b: F.concat(a, b))
    parts = parts.withColumn("block", block).withColumn(
        "whole", F.coalesce((F.octet_length("block") == F.col("total_bytes")) & (
            F.col("parts.segment") == F.sequence(F.lit(1), F.size("parts"))), F.lit(False)))
    columns = ["record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", "block", "whole"]
    return whole.select(columns).union(parts.select(columns)).mapInArrow(
        _decoded, "record_id string, record_type string, url string, refers_to string, payload binary, "
                  "payload_bytes long, payload_digest string, complete boolean")


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            raw, at, out = content.as_py(), 0, {c.split()[0]: [] for c in RECORDS.split(", ")}
            if raw[:2] == b"\x1f\x8b":
                raw = gzip.decompress(raw)      # of one member, or one for each record
            while (end := raw.find(END.encode(), at)) >= 0:
                lines = raw[at:end].decode("utf-8", "replace").split("\r\n")
                get = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}.get
                size, begin = int(get("content-length", 0)), end + len(END)
                number = lambda name: int(get(name)) if get(name) else None
                for name, value in (
                        ("record_id", get("warc-record-id")), ("record_type", get("warc-type")),
                        ("url", get("warc-target-uri")), ("refers_to", get("warc-refers-to")),
                        ("payload_digest", (get("warc-payload-digest") or "").rpartition(":")[2] or None),
                        ("payload_bytes", number("warc-payload-length")),
                        ("origin_id", get("warc-segment-origin-id")), ("segment", number("warc-segment-number")),
                        ("total_bytes", number("warc-segment-total-length")), ("block", raw[begin:begin + size])):
                    out[name].append(value)
                at = begin + size + len(END)
            kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[c.split()[0]], kinds[c.split()[1]]) for c in RECORDS.split(", ")], list(out))


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads, sizes, digests, complete = [], [], [], []
        for kind, block, whole, size, digest in zip(*(batch.column(c).to_pylist() for c in (
                "record_type", "block", "whole", "payload_bytes", "payload_digest"))):
            payload = None
            if kind != "revisit":
                payload = _payload(block) if whole else None
                size = None if payload is None else len(payload)
                digest = None if payload is None else hashlib.sha256(payload).hexdigest()
            payloads.append(payload)
            sizes.append(size)
            digests.append(digest)
            complete.append(kind == "revisit" or payload is not None)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("record_id", "record_type", "url", "refers_to")),
             pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
             pa.array(complete)],
            ["record_id", "record_type", "url", "refers_to", "payload", "payload_bytes", "payload_digest", "complete"])


def _payload(block: bytes) -> bytes | None:
    """The body of an HTTP message; None if its chunks are broken."""
    head, _, body = block.partition(END.encode())
    if b"transfer-encoding: chunked" not in head.lower():
        return body if block.startswith(b"HTTP/") else block
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].partition(b";")[0], 16)
        except ValueError:
            return None
        if not size:
            return b"".join(out)
        at = line + 2 + size + 2
        if body[at - 2:at] != b"\r\n":
            return None
        out.append(body[line + 2:at - 2])


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to ``path``, read the archive back, and return one row per page.

    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the page that a revisit repeats) and ``complete``.
    """
    write_archive(pages, path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return read_archive(pages.sparkSession, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"), "complete")
