"""Web pages as WARC records in ZIP packages, written and read by ranges.

A package is a ZIP file with two stored (uncompressed) members: ``archive/data.warc.gz``, one
gzip member per record, and ``indexes/index.jsonl``, which gives each record's place in it.
Being stored, both can be read in place: a reader takes the ZIP's directory from the end
of the file (in its ZIP64 form where sizes need it), finds the members, and fetches
single records by their byte ranges. Nothing is extracted.

Files are opened through pyarrow, which knows local paths and the common object stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.sources.storage import filesystem_of

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
# A package is closed once it holds so many bytes or records, which bounds its index.
PACKAGE_BYTES = 256 << 20
PACKAGE_RECORDS = 50_000
# Records that one task reads back.
TASK_RECORDS = 4096
RECORD_DATE = "2026-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(row: dict) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names it."""
    revisit = row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["size"]
    block = http if revisit else http + row["payload"]
    url = (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['id']}>",
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(row["digest"]).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": IDENTICAL}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, the length the HTTP header gives the payload, and the payload. A response
    whose payload has another length or digest than its headers say is an error."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length"))
    if fields["WARC-Type"] == "response":
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (len(payload), digest) != (size, fields["WARC-Payload-Digest"]):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return fields, size, payload


def _packages(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write the partition's rows and name the finished packages. Names are new for
        every attempt, so a task that is run again leaves no half-written file in use."""
        store, root = filesystem_of(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for part in _slices(batch) for row in part.to_pylist())
        row = next(rows, None)
        while row is not None:
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < PACKAGE_BYTES and len(index) < PACKAGE_RECORDS:
                        packed = gzip.compress(record(row), compresslevel=1, mtime=0)
                        data.write(packed)
                        index.append(json.dumps({"url": row["url"], "offset": at, "length": len(packed)}))
                        at, row = at + len(packed), next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(index)], pa.int64())], ["name", "records"])

    return write


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(a, rows) for a in range(0, batch.num_rows, rows))


def write_packages(
    pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", payload: str = "html", min_revisit_bytes: int = 0
) -> DataFrame:
    """Write ``pages`` as packages below ``folder``; returns their names and record counts.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the one with
    the smallest key is a response and the others revisit it. Null payloads are empty.
    Rows that share a key and a payload are written alike.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), body.alias("payload"), F.unhex(F.sha1(body)).alias("digest"))
    digests = stored(rows.select("id", "digest", F.length("payload").alias("size")), "payload-digests")
    first = digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    first = first.where("first < last").select("digest", "first")
    # Only revisits are listed; a key can stand here once for each of its payloads.
    revisits = digests.join(first, "digest").where("id > first").select("id", "digest", F.col("first").alias("refers_to")).distinct()
    known = rows.join(revisits, ["id", "digest"], "left").withColumn("size", F.length("payload"))
    payload_once = F.when(F.col("refers_to").isNull(), F.col("payload"))
    ready = known.select("id", "url", payload_once.alias("payload"), "digest", "size", "refers_to")
    return stored(ready.mapInArrow(_packages(folder), "name string, records bigint"), "packages")


@dataclass(frozen=True)
class Member:
    """A member of a ZIP file and where its stored bytes lie."""

    name: str
    offset: int
    size: int


def members(file: pa.NativeFile) -> list[Member]:
    """The stored members of a ZIP file, read from its central directory."""
    total = file.size()
    tail_at = max(0, total - 65_557)  # the end record and the longest comment
    tail = file.read_at(total - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or size == 0xFFFFFFFF or start == 0xFFFFFFFF:
        (big_end,) = struct.unpack("<Q", file.read_at(8, tail_at + end - 12))
        count, size, start = struct.unpack("<QQQ", file.read_at(24, big_end + 32))
    directory, at, found = file.read_at(size, start), 0, []
    for _ in range(count):
        method, packed, full, names, extras, comment = struct.unpack_from("<10xH8xIIHHH", directory, at)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + names].decode()
        extra = directory[at + 46 + names : at + 46 + names + extras]
        at += 46 + names + extras + comment
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of the fields that overflow, in this order
                values = iter(struct.unpack(f"<{length // 8}Q", extra[4 : 4 + length // 8 * 8]))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + length :]
        if method != 0:
            continue  # a compressed member can't be read in place
        local_names, local_extras = struct.unpack("<HH", file.read_at(4, header + 26))
        found.append(Member(name, header + 30 + local_names + local_extras, packed))
    return found


def _locate(folder: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem_of(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_file(f"{root}/{name}") as file:
                    found = {m.name: m for m in members(file)}
                    data, index = found[DATA], found[INDEX]
                    rows = [json.loads(x) for x in file.read_at(index.size, index.offset).splitlines()]
                yield pa.RecordBatch.from_pydict(
                    {"name": [name] * len(rows), "at": [data.offset + r["offset"] for r in rows], "length": [r["length"] for r in rows]}
                )

    return work


def _fetch(folder: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem_of(folder)
        file, opened = None, None
        for batch in batches:
            for part in _slices(batch):
                rows = []
                for r in part.to_pylist():
                    if opened != r["name"]:
                        if file:
                            file.close()
                        file, opened = store.open_input_file(f"{root}/{r['name']}"), r["name"]
                    fields, size, payload = parse_record(gzip.decompress(file.read_at(r["length"], r["at"])))
                    rows.append({
                        "record_id": fields["WARC-Record-ID"][10:-1],
                        "url": fields["WARC-Target-URI"],
                        "record_type": fields["WARC-Type"],
                        "refers_to": fields.get("WARC-Refers-To", "")[10:-1] or None,
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "payload_bytes": size,
                        "payload": payload if fields["WARC-Type"] == "response" else None,
                    })
                yield pa.RecordBatch.from_pylist(rows, RECORD)
        if file:
            file.close()

    return work


RECORD = pa.schema(
    [("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def read_packages(spark: SparkSession, packages: DataFrame, folder: str) -> DataFrame:
    """All records of the packages listed in ``packages`` (``name``, ``records``).

    ``record_id``, ``url``, ``record_type``, ``refers_to`` (of revisits), ``payload_digest``,
    ``payload_bytes`` and ``payload`` (null in revisits).
    """
    places = packages.select("name").mapInArrow(_locate(folder), "name string, at bigint, length bigint")
    # Ranges of about a thousand records are dealt out together, each range from one package.
    # The places are small but the records are not, so the number of tasks follows the records.
    tasks = -(-(packages.agg(F.sum("records")).first()[0] or 0) // TASK_RECORDS) or 1
    run = F.floor(F.monotonically_increasing_id() / 1024)
    dealt = places.withColumn("run", run).repartition(tasks, "name", "run").sortWithinPartitions("name", "at").drop("run")
    return dealt.mapInArrow(
        _fetch(folder),
        "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary",
    )
