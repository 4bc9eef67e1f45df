"""Web archives (WARC) with a two-level capture index.

Each task writes one archive of separately compressed records.  A payload that
several pages share is stored once, and the others refer to it as revisits.  The
index sorts captures by reversed-host key into compressed blocks; a sparse
directory keeps each block's first key.  A lookup finds the index file and the
block by binary search, and then reads only the byte ranges of its records.

A null address has the empty key, and a null page an empty payload.  Repeated
rows become records of their own.  Files are written under new names by every
attempt and count only once their captures are stored, so a lost executor leaves
unused files but no wrong ones.
"""

from __future__ import annotations

import base64
import gzip
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import materialize, new_work_dir

# Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
BLOCK_CAPTURES = 500

CAPTURE = "key string, archive string, offset bigint, length bigint"
CAPTURE_TYPE = pa.schema([("key", pa.string()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
INDEX_FILE_TYPE = pa.schema([("first", pa.string()), ("last", pa.string()), ("path", pa.string())])
RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
RECORD_TYPE = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64())])


def url_key(url: str | None) -> str:
    """Sort key of an address: host parts reversed, then path and query, so that a site's pages lie together."""
    rest = (url or "").partition("://")[2] or url or ""
    end = min((i for c in "/?#" if (i := rest.find(c)) >= 0), default=len(rest))
    host, path = rest[:end].lower(), rest[end:].partition("#")[0]
    return f"{','.join(reversed(host.split('.')))}){path or '/'}" if url else ""


def url_keys(url: Column) -> Column:
    """The sort key of each address."""

    @F.arrow_udf("string")
    def keys(urls: pa.Array) -> pa.Array:
        return pa.array([url_key(u) for u in urls.to_pylist()], pa.string())

    return keys(url)


def _open_for_writing(folder: str, suffix: str):
    """A new file in a shared folder: its full path and stream."""
    store, root = fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
    store.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{root}/{name}", compression=None)


def _open_for_reading(path: str) -> pa.NativeFile:
    store, at = fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    return store.open_input_file(at)


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page: dict, date: str) -> bytes:
    """One archive record: a response with its payload, or a revisit with its headers only."""
    payload, target = page["payload"] or b"", page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if target is None else http
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if target is None else 'revisit'}", f"WARC-Record-ID: {_urn(page['page_id'])}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join((page['url'] or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if target is not None:
        headers += [f"WARC-Refers-To: {_urn(target)}",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record; a response's payload is measured, a revisit's is taken from its headers."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    size = len(payload) if response else int(http.rpartition(b"Content-Length: ")[2])
    number = lambda urn: int(urn[len("<urn:page:"):-1]) if urn and urn != _urn(None) else None
    return {
        "page_id": number(fields["WARC-Record-ID"]), "payload_bytes": size,
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To")),
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page and return the captures: key, archive, offset and length."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    # Revisits are found from ids and digests alone, so a page of very many copies isn't gathered with its bytes.
    digests = materialize(records.filter(F.octet_length("payload") >= LEAST_SHARED_BYTES).select("page_id", "digest"))
    shared = materialize(digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).filter("pages > 1").drop("pages"))
    revisits = digests.join(shared, "digest").filter("page_id <> refers_to").distinct()
    records = records.join(revisits, ["page_id", "digest"], "left").select(
        "page_id", "url", "payload", "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        at = 0
        for batch in batches:
            captures = []
            for page in (row for k in range(0, len(batch), 100) for row in batch.slice(k, 100).to_pylist()):
                if out is None:
                    path, out = _open_for_writing(folder, ".warc.gz")
                data = gzip.compress(record(page, date), 6)
                out.write(data)
                captures.append({"key": url_key(page["url"]), "archive": path, "offset": at, "length": len(data)})
                at += len(data)
            yield pa.RecordBatch.from_pylist(captures, CAPTURE_TYPE)
        if out is not None:
            out.close()

    return materialize(records.mapInArrow(write, CAPTURE))


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into index files of compressed blocks; return each file's path and key range.

    A file ends with its directory, the first key and place of every block.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory, rows, at = [], [], 0
        path = out = last = None

        def flush(block: list[dict]) -> None:
            nonlocal path, out, at, last
            if out is None:
                path, out = _open_for_writing(folder, ".idx")
            data = zlib.compress(json.dumps([[r["key"], r["archive"], r["offset"], r["length"]] for r in block]).encode())
            out.write(data)
            directory.append([block[0]["key"], at, len(data)])
            at, last = at + len(data), block[-1]["key"]

        for batch in batches:
            rows += batch.to_pylist()
            while len(rows) >= BLOCK_CAPTURES:
                flush(rows[:BLOCK_CAPTURES])
                rows = rows[BLOCK_CAPTURES:]
        if rows:
            flush(rows)
        if out is not None:
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + len(data).to_bytes(8, "big"))
            out.close()
            yield pa.RecordBatch.from_pylist([{"first": directory[0][0], "last": last, "path": path}], INDEX_FILE_TYPE)

    order = ["key", "archive", "offset"]
    return materialize(captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "first string, last string, path string"))


class IndexFile:
    """Binary search in one index file; the block read last is kept for the next key."""

    def __init__(self, path: str):
        self.file = _open_for_reading(path)
        end = self.file.size() - 8
        size = int.from_bytes(self.file.read_at(8, end), "big")
        self.directory = json.loads(zlib.decompress(self.file.read_at(size, end - size)))
        self.firsts = [entry[0] for entry in self.directory]
        self.held, self.rows = -1, []

    def captures(self, key: str) -> Iterator[list]:
        """The captures with this key, which may fill several blocks."""
        block = max(0, bisect_left(self.firsts, key) - 1)
        while block < len(self.firsts) and self.firsts[block] <= key:
            if block != self.held:
                _, offset, length = self.directory[block]
                self.held, self.rows = block, json.loads(zlib.decompress(self.file.read_at(length, offset)))
            at = bisect_left(self.rows, key, key=lambda r: r[0])
            yield from self.rows[at:bisect_right(self.rows, key, lo=at, key=lambda r: r[0])]
            block += 1


def look_up(keys: DataFrame, index: DataFrame) -> DataFrame:
    """Captures of the distinct addresses in ``keys`` (column ``key``).

    The driver holds one row for each index file, whose number is that of the tasks that wrote them.
    """
    files = sorted((r["first"], r["last"], r["path"]) for r in index.collect())
    firsts, lasts = [f[0] for f in files], [f[1] for f in files]

    @F.arrow_udf("array<string>")
    def files_of(key: pa.Array) -> pa.Array:
        return pa.array([[f[2] for f in files[bisect_left(lasts, k):bisect_right(firsts, k)]] for k in key.to_pylist()],
                        pa.list_(pa.string()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    path, file = row["path"], IndexFile(row["path"])
                for capture in file.captures(row["key"]):
                    found.append(dict(zip(CAPTURE_TYPE.names, capture, strict=True)))
                    if len(found) == 10_000:
                        yield pa.RecordBatch.from_pylist(found, CAPTURE_TYPE)
                        found = []
            yield pa.RecordBatch.from_pylist(found, CAPTURE_TYPE)

    wanted = keys.select("key").distinct().select("key", F.explode(files_of("key")).alias("path"))
    return wanted.repartition("path").sortWithinPartitions("path", "key").mapInArrow(search, CAPTURE)


def read_records(captures: DataFrame) -> DataFrame:
    """Read the records at the captures' byte ranges, archive by archive."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["archive"] != path:
                    path, file = row["archive"], _open_for_reading(row["archive"])
                found.append(parse_record(gzip.decompress(file.read_at(row["length"], row["offset"]))))
            yield pa.RecordBatch.from_pylist(found, RECORD_TYPE)

    ordered = captures.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write archives and their index to a shared folder; return the index files."""
    folder = folder or new_work_dir(spark, "archives")
    return write_index(write_archives(pages, f"{folder}/records"), f"{folder}/index")


def capture_report(pages: DataFrame) -> DataFrame:
    """Archive all pages, look up every address in the index, and read its records back."""
    index = archive_pages(pages.sparkSession, pages)
    return read_records(look_up(pages.select(url_keys(F.col("url")).alias("key")), index))
