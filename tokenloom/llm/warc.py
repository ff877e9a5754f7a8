"""Web archives (WARC) with an index of two levels.

Pages are sorted by a key that starts with the reversed host
(``org,example,www)/path``), so a site's pages stand together.  Each task writes
an archive of single compressed records, and beside it its index: the keys with
their places, in compressed blocks, and a directory of the first key of each
block.  To find a record, a binary search in the list of archives, then in one
directory, leads to one block; the block gives the bytes to read.

A page with the same payload as another is stored as a reference to it.
Archives are read and written through ``pyarrow.fs``, so the folder can be in any
store that it knows.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.llm.tables import stored

BLOCK_KEYS = 1000
Key = tuple[str, int]


class Place(NamedTuple):
    """Where a record is, and for a reference the key of what it refers to."""

    url_key: str
    page_id: int
    offset: int
    length: int
    original_key: str | None
    original_id: int | None


def url_key(url: Column) -> Column:
    """The host's labels from the last to the first, then ``)`` and the rest of
    the address; an address without ``://`` stays as it is, null is empty."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    turned = F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), rest)
    return F.when(F.contains(url, F.lit("://")), turned).otherwise(url)


def store_of(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or an address, and its path there."""
    return fs.FileSystem.from_uri("/" + folder[5:].lstrip("/") if folder.startswith("file:") else folder)


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % 2**64)}>"


def record(page_id: int, url: str, payload: bytes, digest: str, original: int | None, original_url: str) -> bytes:
    """One WARC record of a page, compressed on its own."""
    head = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": record_id(page_id),
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": _line(url),
            "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if original is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": record_id(original), "WARC-Refers-To-Target-URI": _line(original_url)}
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def _line(url: str) -> str:
    return (url or "").replace("\r", "%0D").replace("\n", "%0A")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of a compressed record and its payload."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_of(folder)
        name, offset, places = uuid.uuid4().hex, 0, []  # a repeated task writes files of its own
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{name}.warc.gz", compression=None) as out:
            for batch in batches:
                for r in batch.to_pylist():
                    data = record(r["page_id"], r["url"], (r["payload"] or "").encode(), r["digest"],
                                  r["original_id"], r["original_url"])
                    out.write(data)
                    places.append([r["url_key"], r["page_id"], offset, len(data), r["original_key"], r["original_id"]])
                    offset += len(data)
        if not places:
            return
        directory, offset = [], 0
        with store.open_output_stream(f"{path}/{name}.idx", compression=None) as out:
            for i in range(0, len(places), BLOCK_KEYS):
                block = zlib.compress(json.dumps(places[i:i + BLOCK_KEYS]).encode())
                out.write(block)
                directory.append([*places[i][:2], offset, len(block)])
                offset += len(block)
        with store.open_output_stream(f"{path}/{name}.dir", compression=None) as out:
            out.write(json.dumps(directory).encode())
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (name, *places[0][:2], len(places))],
                                         ["name", "first_key", "first_id", "records"])
    return run


def write_archives(pages: DataFrame, folder: str, least: int = 100) -> list[tuple[str, int, str]]:
    """Write ``pages`` (page_id, url, html) to archives in ``folder`` and return
    the list of archives: first key, first page_id and name of each.

    Of pages with the same payload of at least ``least`` bytes, the one with the
    smallest page_id is written in full, the others refer to it.  A null page is
    empty.  Rows without page_id are left out.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), url_key(F.col("url")).alias("url_key"),
        html.alias("payload"), F.sha2(html, 256).alias("digest"))
    # Stored, so that Spark knows how small it is before it moves any payload.
    first = stored(pages.where(F.octet_length("payload") >= least).groupBy("digest")
                   .agg(F.count("*").alias("copies"), F.min(F.struct("page_id", "url_key", "url")).alias("first"))
                   .where("copies > 1"), "shared-payloads")
    refers = F.col("first.page_id") != F.col("page_id")
    rows = pages.join(first, "digest", "left").select(
        "page_id", "url", "url_key", "digest", F.when(refers, None).otherwise(F.col("payload")).alias("payload"),
        F.when(refers, F.col("first.page_id")).alias("original_id"),
        F.when(refers, F.col("first.url_key")).alias("original_key"),
        F.when(refers, F.col("first.url")).alias("original_url"))
    written = (rows.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
               .mapInArrow(_write(folder), "name string, first_key string, first_id long, records long"))
    return sorted((r.first_key, r.first_id, r.name) for r in written.collect())  # a row for each archive


class Archives:
    """Finds records by key in the archives of a folder."""

    def __init__(self, folder: str, archives: list[tuple[str, int, str]]):
        self.store, self.path = store_of(folder)
        self.archives = archives
        self.directory = lru_cache(64)(self._directory)
        self.block = lru_cache(64)(self._block)

    def _read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        with self.store.open_input_file(f"{self.path}/{name}") as file:
            file.seek(offset)
            return file.read(length)

    def _directory(self, name: str) -> list[tuple[Key, int, int]]:
        return [((key, page), offset, length) for key, page, offset, length in json.loads(self._read(f"{name}.dir"))]

    def _block(self, name: str, offset: int, length: int) -> list[Place]:
        return [Place(*x) for x in json.loads(zlib.decompress(self._read(f"{name}.idx", offset, length)))]

    def find(self, key: Key) -> tuple[str, Place] | None:
        """The archive and place of a page."""
        at = bisect_right(self.archives, key, key=lambda x: x[:2]) - 1
        if at < 0:
            return None
        name = self.archives[at][2]
        directory = self.directory(name)
        _, offset, length = directory[max(bisect_right(directory, key, key=lambda x: x[0]) - 1, 0)]
        block = self.block(name, offset, length)
        at = bisect_right(block, key, key=lambda x: x[:2]) - 1
        return (name, block[at]) if at >= 0 and block[at][:2] == key else None

    def read(self, name: str, place: Place) -> tuple[dict[str, str], bytes]:
        """Header fields and payload of a record; a reference has no payload."""
        return parse_record(self._read(f"{name}.warc.gz", place.offset, place.length))


def read_pages(wanted: DataFrame, folder: str, archives: list[tuple[str, int, str]]) -> DataFrame:
    """Read the records of ``wanted`` (page_id, url) from the archives.

    Returns page_id, url, record_type, refers_to (page_id of the record with the
    payload, for a revisit), payload_bytes and payload_digest (of what was read)
    and html.  Pages that no archive holds give no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Archives(folder, archives)

        @lru_cache(16)
        def original(key: Key) -> tuple[bytes, str]:
            payload = found.read(*found.find(key))[1]
            return payload, hashlib.sha256(payload).hexdigest()

        for batch in batches:
            rows, held = [], 0
            for page, url, key in zip(*(c.to_pylist() for c in batch.columns)):
                if (at := found.find((key, page))) is None:
                    continue
                fields, payload = found.read(*at)
                refers = at[1].original_id
                payload, digest = (payload, hashlib.sha256(payload).hexdigest()) if refers is None \
                    else original((at[1].original_key, refers))
                rows.append((page, url, fields["WARC-Type"], refers, len(payload), digest, payload.decode()))
                held += len(payload)
                if held > 8 << 20:
                    yield _rows(rows)
                    rows, held = [], 0
            yield _rows(rows)

    keys = wanted.where("page_id is not null").select(F.col("page_id").cast("long"), "url", url_key(F.col("url")).alias("url_key"))
    return keys.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("html", pa.string())])
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)
