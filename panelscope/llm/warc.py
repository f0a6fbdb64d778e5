"""Web archives: pages written as WARC records and read back in sequence.

Every record is its own gzip member.  Equal payloads of some length are kept
once: one record carries the payload (``response``), the others point to it
(``revisit``) and keep only the HTTP header.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.llm.tables import read_table, stored
from panelscope.session import output_path, run_id

MIN_REVISIT_BYTES = 1000
# An archive file is closed once it has this many compressed bytes.
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
WARC_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
)


def with_record_types(pages: DataFrame) -> DataFrame:
    """Pages with digest, record type and, for revisits, the page they repeat.

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` the largest page_id
    is the response (all rows with that id, if it is repeated).  Payload
    digests are counted before the join, so a payload that a third of the
    pages share is one row there.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    shared = (
        pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 and original is not null")
        .select("digest", "original")
    )
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return pages.join(shared, "digest", "left").withColumn("refers_to", F.when(revisit, F.col("original")))


def _urn(page_id: str | None) -> str:
    return f"<urn:page:{page_id or ''}>"


def _page_id(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def encode_record(
    page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None
) -> bytes:
    """One WARC record as a gzip member."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if not revisit:
        block += payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": WARC_DATE,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        head["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        head |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it.

    Spark names S3 folders by its own connectors, as ``s3a://`` or ``s3n://``.
    """
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]://", "s3://", folder))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes the records of ``with_record_types``; returns the finished files.

    A repeated task writes new files and only the files of finished tasks are
    listed, so a lost executor leaves no half or double archive in the list.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = file_store(folder)
        store.create_dir(root, recursive=True)
        out, name, records = None, "", 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(name, compression=None)
                out.write(encode_record(row.page_id, row.url, row.html.encode(), row.digest, row.refers_to))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"file": [name.rpartition("/")[2]], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [name.rpartition("/")[2]], "records": [records]})

    # Ids travel as text: pandas turns a nullable long into a float.
    ids = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}
    rows = pages.select("page_id", "url", "html", "digest", "refers_to").withColumns(ids)
    return stored(rows.mapInPandas(write, "file string, records long"), "warc-files")


class _Member:
    """The bytes of one gzip member, decompressed only as far as they are read."""

    def __init__(self, source, rest: bytes):
        self.source, self.rest, self.unzip, self.ready = source, rest, zlib.decompressobj(31), b""

    def more(self) -> bool:
        while not self.unzip.eof:
            data = self.unzip.unconsumed_tail or self.rest or self.source.read(CHUNK)
            self.rest = b""
            if not data:
                raise EOFError("the archive ends inside a record")
            new = self.unzip.decompress(data, CHUNK)
            if new:
                self.ready += new
                return True
        return False

    def line(self) -> bytes:
        while b"\r\n" not in self.ready:
            if not self.more():
                raise ValueError("a header line has no end")
        found, self.ready = self.ready.split(b"\r\n", 1)
        return found

    def headers(self) -> dict[str, str]:
        found = {}
        while text := self.line():
            key, _, value = text.decode().partition(":")
            found[key.lower()] = value.strip()
        return found

    def take(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes in pieces."""
        while n:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            piece, self.ready = self.ready[:n], self.ready[n:]
            n -= len(piece)
            yield piece


def read_records(source) -> Iterator[dict]:
    """The records of an open archive, one after the other.

    Holds one chunk at a time; a wrong length or payload digest is an error.
    """
    rest = b""
    while rest or (rest := source.read(CHUNK)):
        member = _Member(source, rest)
        if not member.line().startswith(b"WARC/"):
            raise ValueError("a gzip member does not start with a WARC record")
        head = member.headers()
        left = int(head["content-length"])
        http_lines = []
        while not http_lines or http_lines[-1]:
            http_lines.append(member.line())
        left -= sum(len(x) + 2 for x in http_lines)
        http = {k.lower(): v for k, _, v in (x.decode().partition(": ") for x in http_lines[1:-1])}
        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
        payload_bytes = int(http["content-length"])
        if head["warc-type"] == "response":
            sha1 = hashlib.sha1()
            for piece in member.take(left):
                sha1.update(piece)
            if left != payload_bytes or sha1.hexdigest() != digest:
                raise ValueError(f"the payload of {head['warc-record-id']} is damaged")
        elif left:
            raise ValueError("a revisit record has a payload")
        if b"".join(member.take(4)) != b"\r\n\r\n" or member.ready or member.more():
            raise ValueError("a record does not end where its length says")
        rest = member.unzip.unused_data
        yield {
            "page_id": _page_id(head["warc-record-id"]),
            "payload_bytes": payload_bytes,
            "payload_digest": digest,
            "record_type": head["warc-type"],
            "refers_to": _page_id(head.get("warc-refers-to")),
            "url": head.get("warc-target-uri"),
        }


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives (``RECORD_SCHEMA``)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = file_store(folder)
        for batch in batches:
            for name in batch["file"]:
                found = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as source:
                    for record in read_records(source):
                        found.append(record)
                        if len(found) == 10_000:
                            yield _frame(found)
                            found = []
                if found:
                    yield _frame(found)

    return files.repartition(max(1, files.count())).mapInPandas(read, RECORD_SCHEMA)


def _frame(records: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(records, dtype=object)
    return frame.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all stored pages to archives and lists what reading them gives.

    A null html is an empty payload; an empty table gives no record.
    """
    folder = output_path(spark, "llm", "warc", run_id())
    files = write_archives(with_record_types(read_table(spark, data_dir, "pages")), folder)
    return read_archives(files, folder)
