"""Writing pages to WARC archives and reading the archives back."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.store import stored
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.tables import table_path

END = b"\r\n\r\n"
RECORDS = ("page_id long, uri string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + END


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 is_revisit: bool, date: str) -> bytes:
    """One record as a gzip member of its own. A revisit holds the HTTP header only."""
    http = header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if is_revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=-._~"),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if is_revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(header("WARC/1.1", fields) + block + END) + packer.flush()


def members(stream: BinaryIO, size: int = 1 << 16) -> Iterator[bytes]:
    """The gzip members of ``stream``, each decompressed as its bytes arrive."""
    data = stream.read(size)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else stream.read(size)
        yield b"".join(parts)
        data = data or stream.read(size)


def parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    head, found, rest = data.partition(END)
    if not found:
        raise ValueError("a header has no end")
    return dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:]), rest


def page_number(urn: str | None) -> int | None:
    number = urn[len("<urn:page:"):-1] if urn else ""
    return int(number) if number else None


def read_record(data: bytes) -> dict:
    """Frame a record by its content length and verify its digests."""
    fields, rest = parse_header(data)
    length = int(fields["Content-Length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != END:
        raise ValueError(f"{fields['WARC-Record-ID']}: the content length doesn't fit the record")
    if fields["WARC-Block-Digest"] != f"sha1:{base32_sha1(block)}":
        raise ValueError(f"{fields['WARC-Record-ID']}: the block's digest is wrong")
    http, payload = parse_header(block)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and digest != base32_sha1(payload):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload's digest is wrong")
    return {"page_id": page_number(fields["WARC-Record-ID"]), "uri": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": page_number(fields.get("WARC-Refers-To")),
            "payload_bytes": int(http["Content-Length"]), "payload_digest": digest, "payload": payload}


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0,
                   date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as one archive per partition.

    Of pages with equal payloads of at least ``min_payload`` bytes, that with the largest
    id is stored in full and the others as revisits of it. Rows that repeat that id are
    stored in full too, as are all rows of such a group that has no ids; a null ``html`` is an
    empty payload, and other columns are ignored.

    A task writes under a name of its own and renames the file when it is complete, so a
    repeated task replaces its archive by an equal one. Any folder that ``pyarrow.fs``
    can open may be given. Returns ``path`` and ``records`` of each archive.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    copies = stored(pages.where(F.length("payload") >= min_payload).groupBy("digest")
                    .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "equal-payloads")

    def write(batches):
        from pyarrow import fs

        files, top = fs.FileSystem.from_uri(folder)
        files.create_dir(top)
        task = TaskContext.get()
        path, own = f"part-{task.partitionId():05d}.warc.gz", f"{top}/.{uuid.uuid4().hex}"
        records = 0
        with files.open_output_stream(own, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "first_id"))):
                    page, url, data, first = (x.as_py() for x in row)
                    out.write(write_record(page, url, data, first, first is not None and page != first, date))
                    records += 1
        files.move(own, f"{top}/{path}")
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": pa.array([records], pa.int64())})

    return stored(pages.join(copies, "digest", "left").select("page_id", "url", "payload", "first_id")
                  .mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives in column ``path``, each from start to end by one task.

    Memory holds one record at a time. A record with a wrong length or digest stops the
    read. ``payloads=False`` verifies the payloads but returns null in their place.
    """
    def read(batches):
        from pyarrow import fs

        schema = pa.schema([("page_id", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch["path"].to_pylist():
                files, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with files.open_input_stream(name, compression=None) as stream:
                    for data in members(stream):
                        row = read_record(data)
                        row["payload"] = row["payload"] if payloads else None
                        rows.append(row)
                        held += len(data) if payloads else 200
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORDS)


def page_archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    return read_archives(write_archives(pages, folder), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
