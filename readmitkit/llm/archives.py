"""Web archives packaged in ZIP files: writing pages, and range-reading them back.

A package is a ZIP file with two stored (uncompressed) members: a WARC file
whose records are compressed one by one, and an index with each record's
offset and length.  The reader finds the members through the ZIP's central
directory, with its ZIP64 extension for large packages, and then reads ranges
of the package; nothing is extracted to disk.

Pages with equal payloads are stored once: the page with the smallest id has a
``response`` record, the others ``revisit`` records that refer to it.
Payloads under ``min_shared_bytes`` are always stored.  A null html is an
empty payload; a null url is replaced by the record's own id.  Rows without a
page id are always stored, under a generated record id, and are read back
without a page id.  Other ids must be unique.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readmitkit.session import checkpoint_dir, path_in

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/pages.jsonl"
PACKAGE_BYTES = 256 << 20
READ_BYTES = 8 << 20
_ID = "urn:x-page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESULT = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None,
                date: str) -> bytes:
    """One uncompressed WARC record; ``first_id`` names the page whose payload is the same."""
    revisit = None not in (page_id, first_id) and first_id != page_id
    name = uuid.uuid4().urn if page_id is None else f"{_ID}{page_id}"
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else name
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{name}>", f"WARC-Target-URI: {target}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <{_ID}{first_id}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one uncompressed record; names in lower case."""
    def headers(part: bytes) -> dict[str, str]:
        pairs = (line.split(":", 1) for line in part.decode("utf-8", "replace").split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, value in pairs}

    head, rest = data.split(b"\r\n\r\n", 1)
    warc = headers(head)
    http, payload = rest[:int(warc["content-length"])].split(b"\r\n\r\n", 1)
    return warc, headers(http), payload


class Package:
    """Stored members of a ZIP file, read by ranges."""

    def __init__(self, file):
        self.file, self.members = file, {}
        size = file.size()
        tail_start = max(0, size - (1 << 16) - 22)
        tail = self.read(tail_start, size - tail_start)
        end = tail.rfind(b"PK\5\6")
        if end < 0:
            raise ValueError("not a ZIP file: it has no end of central directory")
        count, length, start = struct.unpack_from("<10xHII", tail, end)
        if 0xFFFF == count or 0xFFFFFFFF in (length, start):
            locator = self.read(tail_start + end - 20, 20)
            if locator[:4] != b"PK\6\7":
                raise ValueError("the ZIP64 directory has no locator")
            count, length, start = struct.unpack("<32xQQQ", self.read(struct.unpack_from("<Q", locator, 8)[0], 56))
        directory, at = self.read(start, length), 0
        for _ in range(count):
            (signature, method, packed, full, name_len, extra_len, comment_len,
             offset) = struct.unpack_from("<4s6xH8xIIHHH8xI", directory, at)
            if signature != b"PK\1\2":
                raise ValueError("the central directory is damaged")
            name = directory[at + 46:at + 46 + name_len].decode()
            extra = directory[at + 46 + name_len:at + 46 + name_len + extra_len]
            full, packed, offset = self._large(extra, [full, packed, offset])
            self.members[name] = (method, offset, packed)
            at += 46 + name_len + extra_len + comment_len

    @staticmethod
    def _large(extra: bytes, values: list[int]) -> list[int]:
        """Replace values that did not fit 32 bits by those of the ZIP64 field."""
        at = 0
        while at + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, at)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
                return [next(wide) if value == 0xFFFFFFFF else value for value in values]
            at += 4 + length
        return values

    def read(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def stored(self, name: str) -> tuple[int, int]:
        """Where a stored member's bytes begin, and how many there are."""
        method, offset, length = self.members[name]
        if method:
            raise ValueError(f"{name} is compressed and can't be read by ranges")
        name_len, extra_len = struct.unpack_from("<26xHH", self.read(offset, 30))
        return offset + 30 + name_len + extra_len, length

    def records(self) -> Iterator[bytes]:
        """Uncompressed WARC records in index order, from ranges of several records each."""
        start, length = self.stored(INDEX)
        places = [(x["offset"], x["length"]) for x in map(json.loads, self.read(start, length).splitlines())]
        begin, _ = self.stored(RECORDS)
        i = 0
        while i < len(places):
            j = i + 1
            while j < len(places) and places[j][0] + places[j][1] - places[i][0] <= READ_BYTES:
                j += 1
            data = memoryview(self.read(begin + places[i][0], places[j - 1][0] + places[j - 1][1] - places[i][0]))
            for offset, size in places[i:j]:
                at = offset - places[i][0]
                yield zlib.decompress(data[at:at + size], wbits=31)
            i = j


def _write_packages(batches: Iterator[pa.RecordBatch], folder: str, date: str,
                    package_bytes: int) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages; yields the path of each finished package.

    A name is used once, so a repeated task never touches another's file.
    """
    store, root = fs.FileSystem.from_uri(folder)
    rows = (row for batch in batches for row in batch.to_pylist())
    row = next(rows, None)
    while row is not None:
        name = f"{uuid.uuid4().hex}.wacz"
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            index, offset = [], 0
            with package.open(RECORDS, "w", force_zip64=True) as member:
                while row is not None and offset < package_bytes:
                    record = warc_record(row["page_id"], row["url"], row["payload"], row["digest"],
                                         row["first_id"], date)
                    packer = zlib.compressobj(wbits=31)
                    data = packer.compress(record) + packer.flush()
                    member.write(data)
                    index.append(json.dumps({"id": row["page_id"], "offset": offset, "length": len(data)}))
                    offset += len(data)
                    row = next(rows, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([path_in(folder, name)])], ["path"])


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   min_shared_bytes: int = 100, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns the packages' paths.

    ``folder`` is a path or URI that all executors reach.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    shared = (rows.where(F.length("payload") >= min_shared_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Written first, so that its size is known and a small table is not shuffled for.
    shared_path = path_in(folder, "shared-payloads")
    shared.write.parquet(shared_path)
    root = folder if re.match(r"\w+:", folder) else "file://" + folder
    fs.FileSystem.from_uri(root)[0].create_dir(fs.FileSystem.from_uri(root)[1], recursive=True)
    marked = rows.join(spark.read.parquet(shared_path), "digest", "left")
    return marked.select("page_id", "url", "payload", "digest", "first_id").mapInArrow(
        lambda batches: _write_packages(batches, root, date, package_bytes), "path string").checkpoint()


def _read_packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch.column(0).to_pylist()):
        store, inside = fs.FileSystem.from_uri(path)
        with store.open_input_file(inside) as file:
            rows = []
            for data in Package(file).records():
                warc, http, payload = parse_record(data)
                digest, kind = warc["warc-payload-digest"].removeprefix("sha256:"), warc["warc-type"]
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"a payload in {path} doesn't have the digest of its record")
                number, first = (int(x.strip("<>").removeprefix(_ID)) if x and _ID in x else None
                                 for x in (warc["warc-record-id"], warc.get("warc-refers-to")))
                rows.append((number, int(http["content-length"]), digest, kind, first))
        columns = [list(x) for x in zip(*rows, strict=True)]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)],
                                         [x.split()[0] for x in RESULT.split(", ")])


def read_archives(packages: DataFrame) -> DataFrame:
    """One row per record of the packages whose paths are given; payloads are checked."""
    # A given number of partitions is kept, however little the paths themselves take.
    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(_read_packages, RESULT)


def archive_and_read_back(pages: DataFrame) -> DataFrame:
    """Archive pages under the session's checkpoint folder and list the records read from there."""
    folder = path_in(checkpoint_dir(pages.sparkSession), f"archives-{uuid.uuid4().hex}")
    return read_archives(write_archives(pages, folder))
