"""Web archives: WARC files with one gzip member per record, written and read as streams.

The writer stores a payload once; further records with the same payload are
revisits that refer to it.  The reader inflates a file piece by piece, cuts
records by their declared lengths, and verifies every payload's digest, so
neither side ever holds more than one record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlake.session import new_output_dir

CHUNK = 1 << 20
RECORDS = ("record_id string, record_type string, refers_to string, uri string, payload_digest string, "
           "payload_bytes bigint, payload binary, intact boolean")


def location(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file on shared storage."""
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri.removeprefix("file:")


def payload_digest(payload: Column | str) -> Column:
    return F.sha1(payload)


def record(kind: str, record_id: str, refers_to: str | None, uri: str, digest: str, payload: bytes) -> bytes:
    """One record before compression.  A revisit keeps the HTTP headers, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> list[str]:
    """Write one archive per partition of ``pages`` and return their paths.

    ``pages`` has ``record_id, refers_to, uri, digest`` (hex SHA-1) and ``payload``;
    those with ``refers_to`` become revisits.  Every attempt of a task writes a
    file of its own and only that of the successful one is returned, so a lost
    executor leaves no half archive behind in the result.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = location(folder)
        store.create_dir(path)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            for row in batch.itertuples():
                digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
                uri = "".join((row.uri or "").split("\r")).replace("\n", "")
                member = zlib.compressobj(wbits=31)
                data = record("revisit" if row.refers_to else "response", row.record_id, row.refers_to, uri, digest,
                              row.payload)
                out.write(member.compress(data) + member.flush())
        if out:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    # One short row for each archive.
    return [r["path"] for r in pages.select("record_id", "refers_to", "uri", "digest", "payload")
            .mapInPandas(write, "path string").collect()]


class Inflated:
    """The decompressed bytes of one gzip member after another, read on demand."""

    def __init__(self, stream):
        self.stream, self.raw, self.ready = stream, b"", b""
        self.member = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        if self.member.eof:
            self.raw, self.member = self.member.unused_data, zlib.decompressobj(wbits=31)
        if not self.raw:
            self.raw = self.stream.read(CHUNK)
            if not self.raw:
                return False
        self.ready += self.member.decompress(self.raw, CHUNK)
        self.raw = self.member.unconsumed_tail
        return True

    def line(self) -> bytes:
        while b"\r\n" not in self.ready and self._more():
            pass
        line, _, self.ready = self.ready.partition(b"\r\n")
        return line

    def take(self, length: int) -> bytes:
        parts, missing = [], length
        while missing:
            if not self.ready and not self._more():
                raise EOFError(f"the archive ends {missing} bytes before its record does")
            parts.append(self.ready[:missing])
            self.ready = self.ready[missing:]
            missing -= len(parts[-1])
        return b"".join(parts)

    def ended(self) -> bool:
        while not self.ready and self._more():
            pass
        return not self.ready


def records(stream) -> Iterator[tuple]:
    """The records of an archive in order, as in ``RECORDS``; ``intact`` tells whether a stored payload has its digest."""
    data = Inflated(stream)
    while not data.ended():
        version = data.line()
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {version[:20]!r}")
        head = {}
        while line := data.line():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = data.take(int(head["content-length"]))
        data.take(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        length = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")),
                      len(payload))
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
        stored = head["warc-type"] == "response"
        intact = not stored or base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
        yield (head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-refers-to", "").strip("<>") or None,
               head.get("warc-target-uri"), digest, length, payload if stored else None, intact)


def read_archives(spark, paths: list[str]) -> DataFrame:
    """Every record of the archives, read in order within each; the archives are spread over the tasks."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        for path in (p for batch in batches for p in batch["path"]):
            store, name = location(path)
            with store.open_input_stream(name, compression=None) as stream:
                rows, size = [], 0
                for row in records(stream):
                    rows.append(row)
                    size += len(row[6] or b"")
                    if size > 8 * CHUNK or len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    slices = spark.sparkContext.parallelize([(p,) for p in paths], max(1, len(paths)))
    return spark.createDataFrame(slices, "path string").mapInPandas(read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``page_id, url, html`` to archives under the shared folder, read them back and return the records.

    Of pages with equal content the one with the smallest page_id holds it and
    the others refer to it; null content is empty.  A page without an id
    refers to one with an id if there is any.  Pages equal in id and content
    are stored each.
    """
    spark = pages.sparkSession
    name = F.concat(F.lit("urn:x-page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    content = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", name.alias("record_id"), F.col("url").alias("uri"), content.alias("payload"))
    known = known.withColumn("digest", payload_digest("payload"))
    firsts = known.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.concat(F.lit("urn:x-page:"), F.col("first")))
    paths = write_archives(known.join(firsts, "digest").withColumn("refers_to", again), new_output_dir(spark, "warc"))
    return read_archives(spark, paths)
