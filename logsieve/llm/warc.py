"""Web archives packaged as ZIP files: written by Spark tasks, read by range.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``,
in which every record is a gzip member of its own, and ``indexes/index.cdxj``,
which names the place of each record. The reader never extracts a package. It
parses the central directory (with its ZIP64 form for large packages), finds
where the members lie, reads the index and then just the bytes of each record.

Packages lie in a folder that all executors share. Paths may name any store
that ``pyarrow.fs`` reaches, local folders included.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import spread_join, stored
from logsieve.session import run_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"

#: Stands for a missing page_id in the archives.
NO_ID = -(2**63)

#: A package is closed once its records have this many bytes.
PACKAGE_BYTES = 64 << 20

#: The archive date of every record, so that writing again gives the same bytes.
DATE = "1970-01-01T00:00:00Z"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """A response, or a revisit that keeps the HTTP head and names the record with the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is None:
        head += payload
    else:
        lines += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join([*lines, f"Content-Length: {len(head)}", "", ""]).encode() + head + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers and block of one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    http_fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {"fields": fields, "payload": payload, "payload_bytes": int(http_fields["Content-Length"])}


class ZipDirectory:
    """Members of a ZIP file and where their bytes lie, from its directories only."""

    def __init__(self, file, size: int):
        self.file = file
        tail_size = min(size, 65_535 + 22)
        tail = self.read(size - tail_size, tail_size)
        at = tail.rfind(b"PK\x05\x06")
        if at < 0:
            raise ValueError("no end of central directory")
        entries, length, start = struct.unpack("<HII", tail[at + 10 : at + 20])
        if entries == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
            locator = self.read(size - tail_size + at - 20, 20)
            if locator[:4] != b"PK\x06\x07":
                raise ValueError("no ZIP64 locator")
            end = self.read(struct.unpack("<Q", locator[8:16])[0], 56)
            length, start = struct.unpack("<QQ", end[40:56])
        self.members = dict(self._entries(self.read(start, length)))

    def read(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    @staticmethod
    def _entries(data: bytes) -> Iterator[tuple[str, tuple[int, int, int]]]:
        at = 0
        while data[at : at + 4] == b"PK\x01\x02":
            method = struct.unpack_from("<H", data, at + 10)[0]
            packed, full, name_len, extra_len, note_len = struct.unpack_from("<IIHHH", data, at + 20)
            offset = struct.unpack_from("<I", data, at + 42)[0]
            name = data[at + 46 : at + 46 + name_len].decode()
            extra, k = data[at + 46 + name_len : at + 46 + name_len + extra_len], 0
            while k + 4 <= len(extra):
                kind, size = struct.unpack_from("<HH", extra, k)
                if kind == 1:  # only the fields that overflow are there, in this order
                    large = iter(struct.unpack_from(f"<{size // 8}Q", extra, k + 4))
                    full = next(large) if full == 0xFFFFFFFF else full
                    packed = next(large) if packed == 0xFFFFFFFF else packed
                    offset = next(large) if offset == 0xFFFFFFFF else offset
                k += 4 + size
            yield name, (method, offset, packed)
            at += 46 + name_len + extra_len + note_len

    def locate(self, name: str) -> tuple[int, int]:
        """Start and length of a stored member's bytes."""
        method, offset, length = self.members[name]
        if method != 0:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        name_len, extra_len = struct.unpack("<HH", self.read(offset + 26, 4))
        return offset + 30 + name_len + extra_len, length


def _write_package(folder: str, records: list[bytes], index: list[str]) -> str:
    """Write under a name of its own, so that a repeated task leaves no half file in use."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(zipfile.ZipInfo(DATA), b"".join(records))
        package.writestr(zipfile.ZipInfo(INDEX), "".join(index))
    store, path = open_store(f"{folder}/{uuid.uuid4().hex}.wacz")
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path) as file:
        file.write(out.getbuffer())
    return f"{folder}/{path.rpartition('/')[2]}"


def write_archives(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Archive pages (page_id, url, html); returns the paths of the packages in use.

    Of pages with equal payloads the one with the largest page_id is stored
    as a response and the others as revisits. A NULL url or html is empty. A
    page without an id counts as smaller than all others; rows that repeat the
    largest id of their payload are all responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", "html", F.sha1(payload).alias("sha"))
    repeated = (
        pages.select("page_id", F.sha1(payload).alias("sha"))
        .groupBy("sha")
        .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("sha", "kept")
    )
    # Pandas would turn integers beside a NULL into floating-point numbers, so no NULL goes there.
    rows = spread_join(rows, repeated, "sha", by="page_id").select(
        F.coalesce("page_id", F.lit(NO_ID)).alias("page_id"), "url", "html", F.coalesce("kept", "page_id", F.lit(NO_ID)).alias("kept")
    )

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, index, size = [], [], 0
        for part in parts:
            for page_id, url, html, kept in part.itertuples(index=False):
                refers_to = None if kept == page_id else kept
                data = gzip.compress(warc_record(page_id, url or "", (html or "").encode(), refers_to), 1, mtime=0)
                index.append(f"{page_id} {DATE} {json.dumps({'offset': size, 'length': len(data)})}\n")
                records.append(data)
                size += len(data)
                if size >= package_bytes:
                    yield pd.DataFrame({"path": [_write_package(folder, records, index)]})
                    records, index, size = [], [], 0
        if records:
            yield pd.DataFrame({"path": [_write_package(folder, records, index)]})

    return rows.mapInPandas(write, "path string")


def read_archives(packages: DataFrame) -> DataFrame:
    """One row per record of the packages in column ``path``.

    ``payload`` is NULL for a revisit; its size and digest are those of the
    payload it stands for.
    """

    def records(path: str) -> Iterator[tuple]:
        store, name = open_store(path)
        with store.open_input_file(name) as file:
            directory = ZipDirectory(file, file.size())
            data, _ = directory.locate(DATA)
            for line in directory.read(*directory.locate(INDEX)).decode().splitlines():
                place = json.loads(line.split(" ", 2)[2])
                record = parse_record(gzip.decompress(directory.read(data + place["offset"], place["length"])))
                fields, kind = record["fields"], record["fields"]["WARC-Type"]
                refers_to = fields.get("WARC-Refers-To")
                yield (
                    int(fields["WARC-Record-ID"][10:-1]),
                    fields["WARC-Target-URI"],
                    record["payload"] if kind == "response" else None,
                    record["payload_bytes"],
                    fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                    kind,
                    int(refers_to[10:-1]) if refers_to else None,
                )

    columns = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for path in part["path"]:
                rows = []
                for row in records(path):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    kinds = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    spread = packages.repartition(packages.sparkSession.sparkContext.defaultParallelism * 2, "path")
    return spread.mapInPandas(read, kinds).withColumn("page_id", F.nullif("page_id", F.lit(NO_ID)))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to a new archive folder in the shared folder and read them back."""
    paths = stored(write_archives(pages, run_dir(pages.sparkSession, "archives")), "archive-packages")
    return read_archives(paths)
