"""Writes web pages as WARC archives and reads archives of any size in parallel.

Each record is a gzip member of its own, as the format asks. The reader deals byte
ranges of the files to tasks: a task looks for gzip's first bytes in its range,
takes a place for a record only if its start decodes to a WARC header, and owns the
records that start inside the range, reading past its end to finish the last one.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.llm.links import stored

#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
SPLIT_BYTES = 16 << 20
#: Tasks that read archives; beyond as many splits, a task reads several.
MOST_TASKS = 20_000
_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_PIECE = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(path)
    return (fs.LocalFileSystem(), parts.path) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, length: int, refers_to: int | None) -> bytes:
    """One WARC record, not yet compressed; a revisit leaves the payload out but keeps its length and digest.

    A page without an id gets a record id made up for it.
    """
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"\s+", "%20", url.strip()))
    if refers_to is not None:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as archives in the shared ``folder``; returns their (path, bytes).

    A NULL html is an empty payload. Of pages with equal payloads of at least
    ``REVISIT_BYTES``, the one with the largest id holds the payload and the others
    refer to it; pages without an id always hold their own. Each task writes a file of its own and only files of finished tasks
    are listed, so a repeated task does no harm.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    large = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", "digest")
    holders = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    revisits = large.join(holders, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _file_system(folder)
        system.create_dir(base, recursive=True)
        name, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page_id, url, text, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                payload = text.encode()
                gzip = zlib.compressobj(3, zlib.DEFLATED, 31)
                member = gzip.compress(record(page_id, url, payload, digest, len(payload), refers_to)) + gzip.flush()
                out = out or system.open_output_stream(f"{base}/{name}", compression=None)
                out.write(member)
                size += len(member)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "bytes": [size]})

    return stored(rows.mapInArrow(write, "path string, bytes long"))


def members(file: pa.NativeFile, start: int, end: int, size: int) -> Iterator[tuple[bytes, bool]]:
    """(record, whether it is complete) for the records that start in bytes ``start`` to ``end`` of a file."""
    data = memoryview(file.read_at(min(end + len(_MAGIC) - 1, size) - start, start))
    raw, at = data.obj, 0
    while (at := raw.find(_MAGIC, at)) >= 0 and start + at < end:
        gzip, parts, place, head = zlib.decompressobj(31), [], start + at, b""
        try:
            while not gzip.eof and place < size:
                inside = data[place - start:place - start + _PIECE] if place < start + len(data) else file.read_at(_PIECE, place)
                parts.append(gzip.decompress(inside))
                place += len(inside) - len(gzip.unused_data)
                head = (head + parts[-1][:len(_VERSION)])[:len(_VERSION)]
                if not _VERSION.startswith(head):
                    break
        except zlib.error:
            place = start + at + 1  # a record that began well is reported as far as it could be read
        if head == _VERSION:
            yield b"".join(parts), gzip.eof
            at = max(place - start, at + 1)
        else:
            at += 1


def parse(data: bytes) -> dict[str, object]:
    """A record's header fields in lower case, and under "http" and "payload" the two parts of its block."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields: dict[str, object] = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("utf-8", "replace")] = value.strip().decode("utf-8", "replace")
    length = str(fields.get("content-length", ""))
    block = rest[:int(length)] if length.isdigit() else rest
    is_http = str(fields.get("content-type", "")).startswith("application/http")
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    return fields | {"http": http, "payload": payload}


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives in ``files`` (path, bytes), in splits of ``SPLIT_BYTES``.

    Returns record_id, record_type, target_uri, refers_to, payload_digest (as the
    header states it), payload_length (the HTTP header's length, else that of the
    payload), payload, and complete: false where a record is cut off or damaged.
    """
    splits = files.where("bytes > 0").withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(SPLIT_BYTES).cast("long"))))
    schema = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
                       + [("payload_length", pa.int64()), ("payload", pa.binary()), ("complete", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = _file_system(path)
                rows, held = [], 0
                with system.open_input_file(name) as file:
                    for data, complete in members(file, start, min(start + SPLIT_BYTES, size), size):
                        x = parse(data)
                        stated = re.search(rb"(?i)^content-length:\s*(\d+)", x["http"], re.MULTILINE)
                        rows.append([x.get("warc-record-id"), x.get("warc-type"), x.get("warc-target-uri"), x.get("warc-refers-to"),
                                     x.get("warc-payload-digest"), int(stated[1]) if stated else len(x["payload"]), x["payload"], complete])
                        held += len(data)
                        if held > SPLIT_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # Each split is one small row, so Spark would gather them in a few tasks: a fixed number of partitions keeps them apart.
    tasks = files.agg(F.coalesce(F.sum(F.ceil(F.col("bytes") / SPLIT_BYTES)), F.lit(0))).first()[0]
    spread = splits.select("path", "bytes", "start").repartition(max(1, min(int(tasks), MOST_TASKS)), "path", "start")
    return spread.mapInArrow(read, "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
                                   "payload_length long, payload binary, complete boolean")
