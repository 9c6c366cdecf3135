"""Web archives: write crawled pages as WARC records into ZIP packages, and read packages by range.

A package holds the records in archive/data.warc.gz (each record a gzip member of its own) and their places
in indexes/index.cdxj. Both are stored in the ZIP without further compression, so that a reader needs only
the package's directory, the index and the bytes of the record it wants. The reader below does this without
unpacking anything: it finds the end record, follows the ZIP64 one if there is one, and reads ranges.

A payload that an earlier page has already is not stored again; a revisit record refers to that page.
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
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import new_folder, read_table, stored

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 32 << 20
PAGE_URN = "urn:page:"
CAPTURED = "2000-01-01T00:00:00Z"  # pages carry no time of their own
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, html string"


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return fs.FileSystem.from_uri(uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def warc_record(page_id: int, url: str | None, html: str, refers_to: int | None) -> bytes:
    """A response record with the whole payload, or a revisit record without it."""
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{PAGE_URN}{page_id}>", "WARC-Date": CAPTURED,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"{PAGE_URN}{page_id}",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(), "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE_URN}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(content)}\r\n\r\n"
    return head.encode() + content + b"\r\n\r\n"


def package(records: list[tuple[int, bytes]]) -> bytes:
    """A ZIP package of gzipped records, given with their page ids."""
    index, at = [], 0
    for page_id, data in records:
        index.append(json.dumps({"page": page_id, "offset": at, "length": len(data)}))
        at += len(data)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as file:
        with file.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as member:
            for _, data in records:
                member.write(data)
        file.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
    return out.getvalue()


def _write(batches, folder: str):
    """Write the pages of one task; a repeated attempt writes files of its own, and only those count
    whose names the task returns."""
    storage, path = open_storage(folder)
    storage.create_dir(path, recursive=True)
    held, size = [], 0

    def close():
        name = f"{uuid.uuid4().hex}.wacz"
        with storage.open_output_stream(f"{path}/{name}") as file:
            file.write(package(held))
        return pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"], "records": pa.array([len(held)], pa.int64())})

    for batch in batches:
        for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
            held.append((page_id, gzip.compress(warc_record(page_id, url, html, refers_to), 6, mtime=0)))
            size += len(held[-1][1])
            if size >= PACKAGE_BYTES:
                yield close()
                held, size = [], 0
    if held:
        yield close()


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) as packages into a shared folder; return package and records.

    Of pages with equal payloads of at least least_bytes the one with the smallest page_id is stored and
    the others refer to it. A null html is an empty payload, a null url is named after the page; repeated
    rows are written each. An empty table writes nothing."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    first = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    known = rows.join(first, "digest", "left").select("page_id", "url", "html", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))
    return stored(known.mapInArrow(partial(_write, folder=folder), "package string, records long"), "packages")


class Package:
    """Range reads in a ZIP file whose members are stored. file: has seek(), read() and size()."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        tail_at = max(0, size - (1 << 16) - 22)
        tail = self.range(tail_at, size - tail_at)
        end = tail.rfind(b"PK\5\6")
        if end < 0:
            raise ValueError("no end of central directory: not a ZIP file")
        count, length, start = struct.unpack("<10xHII", tail[end : end + 20])
        if 0xFFFF == count or 0xFFFFFFFF in (length, start):
            signature, wide = struct.unpack("<4s4xQ", self.range(tail_at + end - 20, 16))
            if signature == b"PK\6\7":
                count, length, start = struct.unpack("<32xQQQ", self.range(wide, 56))
        self.members, at, directory = {}, 0, self.range(start, length)
        for _ in range(count):
            method, packed, plain, n_name, n_extra, n_comment, header = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
            name = directory[at + 46 : at + 46 + n_name].decode()
            extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
            while len(extra) >= 4:  # the ZIP64 field holds, in this order, those that are too large for their places
                kind, n = struct.unpack("<HH", extra[:4])
                if kind == 1:
                    wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                    plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
                extra = extra[4 + n :]
            self.members[name] = (method, header, packed)
            at += 46 + n_name + n_extra + n_comment

    def range(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def locate(self, name: str) -> tuple[int, int]:
        """Where the bytes of a stored member start, and how many there are."""
        method, header, length = self.members[name]
        if method:
            raise ValueError(f"{name} is compressed, so ranges of it can't be read")
        n_name, n_extra = struct.unpack("<26xHH", self.range(header, 30))
        return header + 30 + n_name + n_extra, length

    def records(self):
        """The fields and content of each record, in the order of the index."""
        start, _ = self.locate(DATA)
        for line in self.range(*self.locate(INDEX)).decode().splitlines():
            place = json.loads(line)
            head, _, content = gzip.decompress(self.range(start + place["offset"], place["length"])).partition(b"\r\n\r\n")
            fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
            yield fields, content[: int(fields["Content-Length"])]


def _page(name: str) -> int:
    return int(name.strip("<>").removeprefix(PAGE_URN))


def _read(batches):
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    types = [pa.int64() if "long" in c else pa.string() for c in SCHEMA.split(", ")]
    for batch in batches:
        for path in batch["package"].to_pylist():
            storage, name = open_storage(path)
            rows = []
            with storage.open_input_file(name) as file:
                for fields, content in Package(file).records():
                    http, _, payload = content.partition(b"\r\n\r\n")
                    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
                    if not revisit and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                        raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} doesn't match its digest")
                    n_bytes = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
                    rows.append((_page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], n_bytes, digest,
                                 _page(fields["WARC-Refers-To"]) if revisit else None, None if revisit else payload.decode()))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)


def read_packages(packages: DataFrame) -> DataFrame:
    """One row per record of the packages named in the column package: page_id, url (as it was written),
    record_type, payload_bytes, payload_digest, refers_to and html (null for revisits)."""
    # The rows are few and tiny, the packages large: with a number given, tasks aren't merged.
    return packages.select("package").repartition(max(1, packages.count()), "package").mapInArrow(_read, SCHEMA)


def archived_pages(spark, folder: str) -> DataFrame:
    """Write all pages into web archives and report the records read back."""
    packages = write_packages(read_table(spark, folder, "pages"), new_folder(spark, "web-archive"))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
