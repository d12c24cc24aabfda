"""WARC archives: writing pages with revisit and continuation records, and putting them together again."""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.llm.common import slices

# A record block above this size is written as segments, so that no archive outgrows its limit by much.
SEGMENT_BYTES = 16 << 10
ARCHIVE_BYTES = 64 << 20
CHUNK_BYTES = 4 << 10

RECORDS = ("origin_id string, segment int, total_bytes long, record_type string, url string, refers_to string, "
           "payload_digest string, block binary, payload_bytes long, actual_digest string")


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP's chunked transfer framing."""
    parts = [payload[k:k + size] for k in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, without its chunked framing if it has one."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("a chunk is cut short")
        at = end + 4 + size


def first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages whose payload a page with a smaller id has too: page_id, first_id.

    Only ids and digests are shuffled, and smallest ids are found before the shuffle.
    """
    keys = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes)
    keys = keys.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("_key"))
    first = keys.groupBy("_key").agg(F.min("page_id").alias("first_id"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return keys.join(first, "_key").where("page_id <> first_id").select("page_id", "first_id")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Writes a record per page (page_id, url, html) to gzipped archives in ``folder``.

    The first page with a payload of at least ``least_bytes`` is a response, its copies are revisits.
    A null html is an empty payload, a null url is left out; other columns are ignored.  Retried tasks
    write new archives, and the table ``parts`` in the folder names those that count.
    """
    def record(fields: dict, block: bytes) -> bytes:
        lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
        head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
        return gzip.compress(head + block + b"\r\n\r\n", 3)

    def write(batches):
        store, path = fs.FileSystem.from_uri(folder)
        out, size, names = None, 0, []

        def put(data: bytes) -> None:
            nonlocal out, size
            if out is None or size > ARCHIVE_BYTES:
                if out is not None:
                    out.close()
                store.create_dir(path)
                names.append(f"{uuid.uuid4().hex}.warc.gz")
                out, size = store.open_output_stream(f"{path}/{names[-1]}", compression=None), 0
            out.write(data)
            size += len(data)

        for batch in slices(batches, "html"):
            for page in batch.to_pylist():
                payload, name = (page["html"] or "").encode(), f"urn:page:{page['page_id']}"
                fields = {"WARC-Record-ID": f"<{name}>", "WARC-Type": "response", "WARC-Date": "2020-01-01T00:00:00Z",
                          "WARC-Target-URI": page["url"] and "".join(page["url"].split()), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
                          "Content-Type": "application/http;msgtype=response"}
                if page["first_id"] is not None:
                    fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{page['first_id']}>",
                               "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    put(record(fields, b"HTTP/1.1 200 OK\r\n\r\n"))
                    continue
                block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
                if len(block) <= segment_bytes:
                    put(record(fields, block))
                    continue
                starts = range(0, len(block), segment_bytes)
                for k, start in enumerate(starts, 1):
                    if k > 1:
                        fields = {"WARC-Record-ID": f"<{name}:{k}>", "WARC-Type": "continuation", "WARC-Date": "2020-01-01T00:00:00Z",
                                  "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Total-Length": len(block) if k == len(starts) else None}
                    put(record(fields | {"WARC-Segment-Number": k}, block[start:start + segment_bytes]))
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["name"])

    # The table of copies is small; pages are dealt by their unique id.
    marked = pages.select("page_id", "url", "html").join(first_copies(pages, least_bytes), "page_id", "left")
    marked.mapInArrow(write, "name string").write.parquet(f"{folder}/parts")


def _records(stream):
    """Header fields (in lower case) and block of each record of an unpacked archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, folder: str, keep_payload: bool = False) -> DataFrame:
    """One row per response, revisit or other first record: its type, digest and payload, with segments rejoined.

    Continuations are grouped by their origin's identifier and ordered by segment number, wherever
    they were written; the length and the digest of the whole must be as announced, else ``complete``
    is false and the payload's columns are null.  Only segments carry their bytes through the shuffle
    unless payloads are kept.
    """
    names = "origin_id, record_type, url, refers_to, payload_digest, payload_bytes, complete, payload".split(", ")

    def read(batches):
        store, path = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["name"].to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for fields, block in _records(stream):
                    part = fields.get("warc-segment-number")
                    kind = fields["warc-type"]
                    payload = http_payload(block) if part is None and kind == "response" else None
                    total = fields.get("warc-segment-total-length")
                    kept = block if part or keep_payload and kind == "response" else None
                    rows.append((fields.get("warc-segment-origin-id", fields["warc-record-id"]).strip("<>"), int(part or 0), total and int(total),
                                 None if kind == "continuation" else kind, fields.get("warc-target-uri"), (fields.get("warc-refers-to") or "").strip("<>") or None,
                                 fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, kept,
                                 None if payload is None else len(payload), None if payload is None else digest(payload)))
                    size += len(kept or b"") + 200
                    if size > 8 << 20:
                        yield _batch(rows, RECORDS)
                        rows, size = [], 0
            if rows:
                yield _batch(rows, RECORDS)

    def rejoin(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                parts, n, actual, payload = r["parts"], r["payload_bytes"], r["actual_digest"], None
                whole = r["record_type"] is not None
                blocks = [p["block"] for p in parts if p["block"] is not None]
                if parts[0]["segment"] or len(parts) > 1:
                    whole &= [p["segment"] for p in parts] == list(range(1, len(parts) + 1)) and sum(map(len, blocks)) == r["total_bytes"]
                if whole and blocks:
                    payload = http_payload(b"".join(blocks))
                    n, actual = len(payload), digest(payload)
                whole &= actual in (None, r["payload_digest"] or actual)
                rows.append((r["origin_id"], r["record_type"], r["url"], r["refers_to"], r["payload_digest"] or actual,
                             n if whole else None, whole, payload if whole and keep_payload else None))
            yield _batch(rows, ", ".join(f"{c} {t}" for c, t in zip(names, ["string"] * 5 + ["long", "boolean", "binary"])))

    archives = spark.read.schema("name string").parquet(f"{folder}/parts")
    found = archives.repartition(max(1, archives.count())).mapInArrow(read, RECORDS)
    single = [F.max(c).alias(c) for c in ("total_bytes", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", "actual_digest")]
    grouped = found.groupBy("origin_id").agg(*single, F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    return grouped.mapInArrow(rejoin, "origin_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, complete boolean, payload binary")


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [c.split() for c in columns.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(v, types[t]) for v, (_, t) in zip(zip(*rows), fields)], [c for c, _ in fields])


def page_records(records: DataFrame) -> DataFrame:
    """The archive's view of each page; a revisit has the payload size of the response it refers to."""
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).cast("long")
    pages = records.select(number("origin_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                           F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))
    first = pages.where("record_type = 'response'").select(F.col("payload_digest"), F.col("payload_bytes").alias("_bytes")).groupBy("payload_digest").agg(F.max("_bytes").alias("_bytes"))
    joined = pages.join(first, "payload_digest", "left")
    return joined.select("page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
