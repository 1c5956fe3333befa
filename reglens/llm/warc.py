"""Web archives: writing WARC files, and rewriting files that were compressed
as one gzip stream so that single records can be read.

A WARC file compressed as a whole can only be read from its start.
``normalise_archives`` inflates each such file once, writes every record as a
gzip member of its own, and puts an offset index beside the file
(``<name>.idx``: one JSON line per record).  With the index, a reader seeks to
any record and inflates that one alone.

Files are read and written as streams through pyarrow's file systems (local,
HDFS, S3, GCS, by the path's scheme), one file per task, a block at a time, so
memory does not grow with the size of a file or record.  A file appears under
its final name only once complete; a task that runs again writes the same file.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, functions as F

from reglens.session import persist, scratch_path

BLOCK = 1 << 20
GZIP = 31  # zlib's window setting for gzip members
INDEX_COLUMNS = ("file string, offset bigint, length bigint, record_id string, record_type string, "
                 "target_uri string, payload_digest string, refers_to string, payload_bytes bigint")
#: Every record carries this date, so that a task that runs again writes the same bytes.
RECORD_DATE = dt.datetime(2024, 1, 1).strftime("%Y-%m-%dT%H:%M:%SZ")


def base32_sha1(hex_digest: str) -> str:
    """The bare upper-case base32 form in which WARC headers give a SHA-1."""
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def record_urn(record_id: str) -> str:
    return f"<urn:record:{record_id}>"


def warc_record(record_id: str, uri: str | None, payload: bytes, digest: str,
                refers_to: str | None = None) -> bytes:
    """One WARC record holding an HTTP response, or for a copy a revisit record
    with the response's headers only that refers to the record with the body."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: {record_urn(record_id)}", f"WARC-Date: {RECORD_DATE}",
               f"WARC-Payload-Digest: sha1:{digest}",
               "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:
        headers.append("WARC-Target-URI: " + "".join(uri.split()))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {record_urn(refers_to)}",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_whole(path: str, write: Callable[[BinaryIO], None]) -> None:
    """Write a file under a passing name and rename it once it is complete."""
    files, place = pafs.FileSystem.from_uri(path)
    passing = f"{place}.{uuid.uuid4().hex}.part"
    files.create_dir(place.rsplit("/", 1)[0], recursive=True)
    with files.open_output_stream(passing) as out:
        write(out)
    files.move(passing, place)


def mark_copies(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``pages`` with ``digest`` (hex SHA-1 of the UTF-8 payload) and
    ``refers_to``: for a page whose payload another page with a larger id also
    has, the largest such id, else NULL.  A NULL payload counts as empty."""
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    hashed = pages.withColumn("digest", F.sha1(payload))
    # The written table keeps the aggregate out of the join's own stage, so
    # that a payload that many pages share can be split over tasks.
    last = persist(hashed.groupBy("digest").agg(F.max(id_col).alias("last_id"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("digest", "last_id"))
    return (hashed.join(last, "digest", "left")
                  .withColumn("refers_to", F.when(F.col("last_id") > F.col(id_col), F.col("last_id")))
                  .drop("last_id"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one WARC record per row of ``pages``, each partition as one file
    compressed as a single gzip stream.  Returns the ``file`` paths written."""
    rows = mark_copies(pages.select(id_col, url_col, html_col), id_col, html_col).select(
        F.spark_partition_id().alias("part"), F.col(id_col).cast("string").alias("id"),
        F.col(url_col).alias("url"), F.col(html_col).alias("html"), "digest",
        F.col("refers_to").cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        path = f"{folder}/part-{first['part'].iloc[0]:05d}.warc.gz"

        def records(out: BinaryIO) -> None:
            deflate = zlib.compressobj(wbits=GZIP)
            batch = first
            while batch is not None:
                for _, key, url, html, digest, refers_to in batch.itertuples(index=False, name=None):
                    out.write(deflate.compress(warc_record(
                        key or "", url, (html or "").encode(), base32_sha1(digest), refers_to)))
                batch = next(batches, None)
            out.write(deflate.flush())

        _write_whole(path, records)
        yield pd.DataFrame({"file": [path]})

    return persist(rows.mapInPandas(write, "file string"))


class _Inflated:
    """The inflated bytes of a gzip file, however many members it has."""

    def __init__(self, source: BinaryIO):
        self.source, self.ready = source, bytearray()
        self.inflate, self.packed, self.inside = zlib.decompressobj(GZIP), b"", False

    def _more(self) -> bool:
        self.packed = self.packed or self.source.read(BLOCK)
        if not self.packed:
            if self.inside and not self.inflate.eof:
                raise EOFError("the gzip stream is cut off")
            return False
        if self.inflate.eof:
            self.inflate = zlib.decompressobj(GZIP)
        self.inside = True
        self.ready += self.inflate.decompress(self.packed, BLOCK)
        self.packed = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return True

    def head(self) -> bytes | None:
        """The next record's header lines, or None after the last record."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                if self.ready.strip():
                    raise EOFError("the archive ends within a record's header")
                return None
        head = bytes(self.ready[:end + 4])
        del self.ready[:end + 4]
        return head

    def body(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.ready and not self._more():
                raise EOFError("the archive ends within a record")
            piece = bytes(self.ready[:size])
            del self.ready[:size]
            size -= len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:] if x)}


def _bare_id(urn: str | None) -> str | None:
    return urn.removeprefix("<urn:record:").removesuffix(">") if urn else None


def _split_members(source: BinaryIO, out: BinaryIO) -> Iterator[dict]:
    """Copy every record of ``source`` to ``out`` as one gzip member; yields its
    index entry."""
    stream, offset = _Inflated(source), 0
    while (head := stream.head()) is not None:
        fields = _fields(head)
        deflate, length = zlib.compressobj(wbits=GZIP), 0
        pieces = (piece for part in ([head], stream.body(int(fields["content-length"]) + 4)) for piece in part)
        for piece in pieces:
            length += out.write(deflate.compress(piece))
        length += out.write(deflate.flush())
        yield {"offset": offset, "length": length, "record_id": _bare_id(fields.get("warc-record-id")),
               "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
               "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "refers_to": _bare_id(fields.get("warc-refers-to"))}
        offset += length


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzipped WARC files so that every record is a member of its own.

    ``files`` has one path per row in column ``file``, and each of its
    partitions is one task (a whole stream can only be inflated in order, so a
    file is the smallest unit of work).  Each file gives a file of the
    same name in ``folder`` and its index ``<name>.idx``.  Returns the paths of
    the new files.  A file without records gives an empty file and index; a
    file cut off within a record raises ``EOFError``.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["file"]):
            target = f"{folder}/{path.rsplit('/', 1)[-1]}"
            files_in, place = pafs.FileSystem.from_uri(path)
            with files_in.open_input_stream(place, compression=None) as source:
                def both(out: BinaryIO, source: BinaryIO = source, target: str = target) -> None:
                    def index(lines: BinaryIO) -> None:
                        for entry in _split_members(source, out):
                            lines.write(json.dumps(entry).encode() + b"\n")
                    _write_whole(f"{target}.idx", index)
                _write_whole(target, both)
            yield pd.DataFrame({"file": [target]})

    return persist(files.select("file").mapInPandas(rewrite, "file string"))


def read_archives(files: DataFrame) -> DataFrame:
    """The records of normalised archives, found through their indexes.

    Returns the index entry of every record and ``payload_bytes``, the size of
    the full payload.  Bodies of response records are inflated one by one and
    must match their digest; a mismatch raises ``ValueError``.
    """
    columns = [c.split()[0] for c in INDEX_COLUMNS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["file"]):
            store, place = pafs.FileSystem.from_uri(path)
            with store.open_input_file(place) as archive, store.open_input_stream(f"{place}.idx") as lines:
                rows, rest = [], b""
                while block := lines.read(BLOCK):
                    *whole, rest = (rest + block).split(b"\n")
                    for entry in map(json.loads, whole):
                        archive.seek(entry["offset"])
                        rows.append({**entry, "file": path, "payload_bytes": _payload_size(archive, entry)})
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []

    return files.select("file").mapInPandas(read, INDEX_COLUMNS)


class _Member:
    """``length`` bytes of an open file as a source of their own."""

    def __init__(self, archive: BinaryIO, length: int):
        self.archive, self.left = archive, length

    def read(self, size: int) -> bytes:
        data = self.archive.read(min(size, self.left))
        self.left -= len(data)
        return data


def _payload_size(archive: BinaryIO, entry: dict) -> int:
    stream = _Inflated(_Member(archive, entry["length"]))
    block = int(_fields(stream.head())["content-length"])
    http = stream.head()
    size = int(_fields(http)["content-length"])
    if entry["record_type"] == "response":
        sha = hashlib.sha1()
        for piece in stream.body(block - len(http)):
            sha.update(piece)
        if base64.b32encode(sha.digest()).decode() != entry["payload_digest"]:
            raise ValueError(f"record {entry['record_id']} does not match its digest")
    return size


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive a table of web pages (page_id, url, html) and read it back.

    Writes the pages to whole-stream WARC files, normalises those, and returns
    per page what the archives hold: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to``, and the ``file``,
    ``offset`` and ``length`` of its record.  Of pages with equal payloads the
    one with the largest id is the response and the others revisit it.  NULL
    html is an empty payload; an empty table gives an empty result; repeated
    rows give a record each.
    """
    folder = scratch_path(pages.sparkSession, "warc")
    whole = write_archives(pages, f"{folder}/whole")
    records = read_archives(normalise_archives(whole, f"{folder}/records"))
    key = pages.schema["page_id"].dataType
    return records.select(F.col("record_id").try_cast(key).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").try_cast(key).alias("refers_to"), "target_uri",
                          "file", "offset", "length")
