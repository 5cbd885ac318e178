"""Web archives (WARC): writing pages and reading them back record by record.

Every record is a gzip member of its own. The reader takes a file as a stream: it
decompresses member after member as bytes arrive, frames each record by its
content length and verifies the payload digest, so it never holds more than one
record. A page whose payload another page has too is written as a revisit record
that names the page with the payload.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.llm.tables import id_and, map_arrow, stored
from sigfuse.session import scratch_path

CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 30
_GZIP = 31  # zlib's window setting for a gzip header and trailer


@dataclass
class Record:
    """One record: its named fields and its content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> tuple[dict[str, str], bytes]:
        """The HTTP fields in the block and the payload after them."""
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return _fields(head), payload


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines if x)}


def write_record(out: BinaryIO, page_id: int, url: str | None, payload: bytes | None, size: int, digest: str,
                 refers_to: int | None) -> int:
    """Append a page as one gzip member; without payload if it revisits another page."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=_GZIP)
    data = packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()
    out.write(data)
    return len(data)


def _members(stream: BinaryIO) -> Iterator[bytearray]:
    """The decompressed members of a gzip file, one after the other."""
    unpacker, member, data, begun = zlib.decompressobj(_GZIP), bytearray(), b"", False
    while data or (data := stream.read(CHUNK)):
        member += unpacker.decompress(data)
        data, begun = unpacker.unused_data if unpacker.eof else b"", not unpacker.eof
        if unpacker.eof:
            yield member
            unpacker, member = zlib.decompressobj(_GZIP), bytearray()
    if begun:
        raise ValueError("the archive ends inside a record")


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive, framed by their content lengths."""
    for member in _members(stream):
        at = 0
        while at < len(member):
            end = member.index(b"\r\n\r\n", at)
            fields = _fields(bytes(member[at:end]))
            start, length = end + 4, int(fields["content-length"])
            if member[start + length:start + length + 4] != b"\r\n\r\n":
                raise ValueError(f"{fields.get('warc-record-id')}: the record is not as long as it says")
            yield Record(fields, bytes(member[start:start + length]))
            at = start + length + 4


def _file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The storage of a path in the forms that Spark uses, and the place there."""
    scheme, colon, rest = uri.partition(":")
    if scheme in ("s3a", "s3n"):
        uri = f"s3:{rest}"
    elif scheme == "dbfs" and colon:
        uri = f"/dbfs/{rest.lstrip('/')}"
    return pyarrow.fs.FileSystem.from_uri(uri)


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write archives under names of their own, so that a repeated task never meets old files."""
    files, root = _file_system(folder)
    out, name, written = None, "", 0
    for batch in batches:
        names = []
        for row in batch.to_pylist():
            if out is None or written > ARCHIVE_BYTES:
                if out:
                    out.close()
                name, written = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                out = files.open_output_stream(f"{root}/{name}", compression=None)
                names.append(name)
            payload = None if row["html"] is None else row["html"].encode()
            written += write_record(out, row["doc_id"], row["url"], payload, row["size"], row["digest"], row["refers_to"])
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{x}" for x in names], pa.string())], ["archive"])
    if out:
        out.close()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Write each page as a record into archives under a shared folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id is written in full; the others revisit it. Null payloads are
    empty; rows without an id take no part; repeated rows become records each.
    Returns the paths of the archives (``archive``), of successful tasks only.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    pages = id_and(pages, id_col, F.col(url_col).cast("string").alias("url"), payload.alias("html"))
    pages = pages.withColumns({"size": F.octet_length("html").cast("long"), "digest": F.sha1("html")})
    large = pages.where(F.col("size") >= least_bytes).select("doc_id", "digest")
    full = large.groupBy("digest").agg(F.max("doc_id").alias("refers_to"), F.min("doc_id").alias("first"))
    revisits = (large.join(full.where("first < refers_to"), "digest").where("doc_id < refers_to")
                .select("doc_id", "refers_to").distinct())
    planned = pages.join(revisits, "doc_id", "left").withColumn(
        "html", F.when(F.col("refers_to").isNull(), F.col("html")))
    files, root = _file_system(folder)
    files.create_dir(root, recursive=True)
    return stored(map_arrow(planned, partial(_write, folder=folder), "archive string"), "archives")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "verified"]
    number = lambda name: int(name.removeprefix("<urn:page:").rstrip(">")) if name else None
    for batch in batches:
        for path in batch["archive"].to_pylist():
            files, place = _file_system(path)
            rows = []
            with files.open_input_stream(place, compression=None) as stream:
                for record in read_records(stream):
                    http, payload = record.payload()
                    digest = record.fields["warc-payload-digest"].removeprefix("sha1:")
                    kind, size = record.fields["warc-type"], int(http["content-length"])
                    name = record.fields["warc-record-id"]
                    if kind == "response":
                        stated, size, digest = digest, len(payload), hashlib.sha1(payload).hexdigest()
                        if digest != stated:
                            raise ValueError(f"{name}: the payload does not have the digest that the record states")
                    rows.append((number(name), size, digest, kind, number(record.fields.get("warc-refers-to")),
                                 record.fields["warc-target-uri"], True if kind == "response" else None))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives at the given paths (``archive``), a task for each file.

    Returns per record ``page_id``, ``payload_bytes``, ``payload_digest`` (both of
    the payload read; of revisits, as stated), ``record_type``, ``refers_to``, ``url``
    and ``verified`` (true; null for revisits, which have no payload to check). An
    archive that is cut off or wrongly framed, or a payload without the digest that
    its record states, fails the job.
    """
    return map_arrow(archives.repartition(archives.count() or 1, "archive"), _read, """page_id long, payload_bytes long, payload_digest string,
                     record_type string, refers_to long, url string, verified boolean""")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to new archives in the shared checkpoint folder and read them back."""
    return read_archives(write_archives(pages, scratch_path(pages.sparkSession, "warc")))
