"""Web archives (WARC) with a two-level capture index.

``write_archive`` stores pages as gzip members in WARC files and indexes them: capture
lines are sorted by URL key (host parts reversed, so a site's pages lie together) and
packed into compressed blocks; a sparse directory holds the first and last key of each block.
The directory lies beside the index, one part per index file, under a list of these files.  A look-up
binary-searches list, part and block and reads only the record's byte range; it needs no Spark job.

Pages with equal large payloads are stored once; the others become revisit records.
Files are written by the tasks themselves through Arrow's file systems to the shared
folder, under a name of their own for each attempt, so a repeated task leaves no half-written file
in the index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice, takewhile
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import full_address, new_folder, write_once

#: Payloads of at least this many bytes are stored once.
MIN_SHARED_BYTES = 1000
#: Capture lines of an index block.
BLOCK_LINES = 3000
#: Compressed bytes that one task reads back.
BYTES_PER_TASK = 8 << 20
#: List of the index files with their first and last keys, one per task that wrote the index.
INDEX_FILES = "index-files.json"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = "url_key string, page_id long, file string, offset long, length long"
DIRECTORY = "first_key string, last_key string, file string, offset long, length long, lines long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"


@dataclass(frozen=True)
class Archive:
    """An archive's folder, its captures in file order, and the directory of its index blocks."""

    folder: str
    captures: DataFrame
    directory: DataFrame


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _write_list(folder: str, file: str, entries: list) -> None:
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{file}", compression=None) as out:
        out.write(json.dumps(entries).encode())


def _read_list(folder: str, file: str) -> list:
    system, path = _open(folder)
    with system.open_input_stream(f"{path}/{file}", compression=None) as source:
        return json.loads(source.read())


def url_key(url: str | None) -> str:
    """``http://a.example.com/x`` as ``com,example,a)/x``; an address without a host stays as it is."""
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname, parts.port
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    return (",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/")
            + (f"?{parts.query}" if parts.query else ""))


def _record(row, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers of its page but not the payload."""
    revisit = not pd.isna(row.refers_to)
    payload = b"" if revisit else (row.html or "").encode("utf-8")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n"
    block = http.encode() + payload
    digest = base64.b32encode(bytes.fromhex(row.payload_digest)).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <urn:page:{'' if pd.isna(row.page_id) else int(row.page_id)}>",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if isinstance(row.url, str):
        head.append("WARC-Target-URI: " + row.url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{int(row.refers_to)}>"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(member: bytes) -> dict:
    """The fields of ``RECORD`` from one gzip member."""
    data = gzip.decompress(member)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    revisit = fields["WARC-Type"] == "revisit"
    if revisit:
        size = int(http.decode().rpartition("Content-Length: ")[2])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "html": None if revisit else payload.decode("utf-8")}


def write_archive(pages: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES) -> Archive:
    """Write ``page_id``, ``url`` and ``html`` of every row as a WARC record and index them.

    Among equal payloads of at least ``min_shared_bytes`` the largest ``page_id`` is the
    response and the others are revisits.  A NULL html is an empty payload.  Rows that
    repeat the response's page_id and payload are written in full again.
    """
    spark = pages.sparkSession
    folder, date = full_address(spark, new_folder(spark, "warc")), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.octet_length(body).cast("long").alias("payload_bytes"),
                        F.sha1(body).alias("payload_digest"))
    shared = write_once(rows.where(F.col("payload_bytes") >= min_shared_bytes).groupBy("payload_digest")
                        .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                        "shared-payloads")
    rows = rows.join(shared, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))).drop("first_id")

    def store(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for frame in frames:
                found = []
                for row in frame.itertuples(index=False):
                    member = gzip.compress(_record(row, date), 4, mtime=0)
                    out.write(member)
                    found.append((url_key(row.url), None if pd.isna(row.page_id) else int(row.page_id), name, at, len(member)))
                    at += len(member)
                yield pd.DataFrame(found, columns=["url_key", "page_id", "file", "offset", "length"]).astype({"page_id": "Int64"})

    captures = write_once(rows.mapInPandas(store, CAPTURE), "captures")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open(folder)
        name, at = f"{uuid.uuid4().hex}.cdx.gz", 0
        lines = (row for frame in frames for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None))
        first, blocks = list(islice(lines, BLOCK_LINES)), []
        if not first:
            return
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            while first:
                member = gzip.compress("\n".join(map(json.dumps, first)).encode(), 6, mtime=0)
                out.write(member)
                blocks.append((first[0][0], first[-1][0], name, at, len(member), len(first)))
                at += len(member)
                first = list(islice(lines, BLOCK_LINES))
        _write_list(folder, f"{name}.blocks.json", blocks)
        yield pd.DataFrame(blocks, columns=["first_key", "last_key", "file", "offset", "length", "lines"])

    directory = write_once(captures.orderBy("url_key", "page_id", "file", "offset").mapInPandas(pack, DIRECTORY), "directory")
    files = directory.groupBy("file").agg(F.min("first_key").alias("first"), F.max("last_key").alias("last"))
    _write_list(folder, INDEX_FILES, sorted((f["first"], f["last"], f["file"]) for f in files.collect()))
    return Archive(folder, captures, directory)


def _read_range(folder: str, file: str, offset: int, length: int) -> bytes:
    system, path = _open(folder)
    with system.open_input_file(f"{path}/{file}") as source:
        return source.read_at(length, offset)


def look_up(folder: str, url: str) -> list[dict]:
    """All records of one address in the archive at ``folder``, by page id, those without one last."""
    key, found = url_key(url), []

    def holding(ranges: list) -> Iterator[list]:
        """Entries, sorted by their first and last keys, whose range holds the key."""
        start = bisect_left(ranges, key, key=lambda entry: entry[1])
        return takewhile(lambda entry: entry[0] <= key, islice(ranges, start, None))

    for _, _, index in holding(_read_list(folder, INDEX_FILES)):
        for _, _, _, offset, length, _ in holding(_read_list(folder, f"{index}.blocks.json")):
            lines = [json.loads(x) for x in gzip.decompress(_read_range(folder, index, offset, length)).split(b"\n")]
            for line in islice(lines, bisect_left(lines, key, key=lambda line: line[0]), None):
                if line[0] != key:
                    break
                found.append(parse_record(_read_range(folder, *line[2:])))
    return sorted(found, key=lambda record: (record["page_id"] is None, record["page_id"] or 0))


def read_archive(archive: Archive) -> DataFrame:
    """Every record that the index lists (columns of ``RECORD``), read file by file in order."""
    folder = archive.folder

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in frame.itertuples(index=False):
                text = zlib.decompress(_read_range(folder, block.file, block.offset, block.length), 31)
                yield pd.DataFrame([json.loads(x)[2:] for x in text.split(b"\n")], columns=["file", "offset", "length"])

    def load(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open(folder)
        name, source = None, None
        for frame in frames:
            for start in range(0, len(frame), 500):
                records = []
                for row in frame.iloc[start:start + 500].itertuples(index=False):
                    if row.file != name:
                        if source:
                            source.close()
                        name, source = row.file, system.open_input_file(f"{path}/{row.file}")
                    records.append(parse_record(source.read_at(row.length, row.offset)))
                yield pd.DataFrame(records).astype({"page_id": "Int64", "refers_to": "Int64"})
        if source:
            source.close()

    places = archive.directory.mapInPandas(unpack, "file string, offset long, length long")
    # the index is small and the records are not, so the number of tasks follows the archive's bytes
    stored = archive.captures.agg(F.sum("length")).first()[0] or 0
    ordered = places.repartitionByRange(1 + stored // BYTES_PER_TASK, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(load, RECORD)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return read_archive(write_archive(pages)).drop("html")
