"""Web pages as WARC records in WACZ archives, written and read in place.

An archive is a ZIP file that holds one WARC file of separately compressed
records, a CDXJ index of them by address, a list of the pages, and a
description with the size and digest of each of these files.  They are stored
without further compression.  A page whose payload equals that of an earlier
page becomes a revisit record, which names that page instead of repeating the
payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.zip_members import stored_members
from ledgerlens.session import ensure_checkpoint_dir

#: A task starts another archive after this many bytes of records.
ARCHIVE_BYTES = 256 << 20
RECORDS_IN_BATCH = 500
WARC_MEMBER, INDEX_MEMBER, PAGES_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj", "pages/pages.jsonl"
PACKAGE_MEMBER, PACKAGE_DIGEST_MEMBER = "datapackage.json", "datapackage-digest.json"
RECORD = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", uri))
    return fs.FileSystem.from_uri(uri)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _target(url: str | None) -> str:
    """The address as it stands in headers: without white space or other characters that need quoting."""
    return quote(url or "", safe="!#$%&()*+,/:;=?@[]~'")


def search_key(target: str) -> str:
    """The address with its host turned round, so that the pages of a domain sort together."""
    try:
        parts = urlsplit(target)
        host, port = parts.hostname, parts.port
    except ValueError:
        return target
    if not host:
        return target
    place = ",".join(reversed(host.removeprefix("www.").split("."))) + ("" if port in (None, 80, 443) else f":{port}")
    return f"{place}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def info_record(date: str) -> bytes:
    """The record that opens a WARC file and says what it holds."""
    block = b"software: ledgerlens\r\nformat: WARC File Format 1.1\r\n"
    headers = ["WARC/1.1", "WARC-Type: warcinfo", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}",
               f"WARC-Filename: {WARC_MEMBER.rsplit('/', 1)[-1]}", "Content-Type: application/warc-fields",
               f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def record_of(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: {_name(page)}", f"WARC-Date: {date}",
               f"WARC-Target-URI: {_target(url)}",
               f"WARC-Payload-Digest: sha1:{digest_of(payload)}", "Content-Type: application/http; msgtype=response",
               f"Content-Length: {len(block)}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_name(refers_to)}",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    return {name.lower(): value for name, value in pairs}


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(record: bytes) -> tuple:
    """A row of ``RECORD``.  Length and digest of a response are taken from its payload."""
    head, rest = record.split(b"\r\n\r\n", 1)
    warc = _headers(head)
    http, payload = rest[:int(warc["content-length"])].split(b"\r\n\r\n", 1)
    is_response = warc["warc-type"] == "response"
    size = len(payload) if is_response else int(_headers(http)["content-length"])
    digest = digest_of(payload) if is_response else warc["warc-payload-digest"].removeprefix("sha1:")
    return (_page(warc["warc-record-id"]), warc["warc-target-uri"], warc["warc-type"], _page(warc.get("warc-refers-to")),
            size, digest, payload if is_response else None)


class Entry(NamedTuple):
    """Where the record of a page lies in the WARC file."""

    page: int | None
    url: str | None
    revisit: bool
    digest: str
    offset: int
    length: int


def _index_line(entry: Entry, stamp: str) -> str:
    target = _target(entry.url)
    found = {"url": target, "mime": "warc/revisit" if entry.revisit else "text/html", "status": "200",
             "digest": f"sha1:{entry.digest}", "length": str(entry.length), "offset": str(entry.offset),
             "filename": WARC_MEMBER.rsplit("/", 1)[-1]}
    return f"{search_key(target)} {stamp} {json.dumps(found)}\n"


def _add_member(archive: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict[str, object]:
    """Store a file in the archive; returns its entry in the archive's description."""
    digest, size = hashlib.sha256(), 0
    with archive.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
            size += len(chunk)
    return {"name": name.rsplit("/", 1)[-1], "path": name, "hash": f"sha256:{digest.hexdigest()}", "bytes": size}


def _write_archive(path: str, pages: Iterator[tuple], date: str) -> int:
    """Write pages until the archive is full or none is left; returns the number of pages."""
    entries: list[Entry] = []

    def records() -> Iterator[bytes]:
        head = gzip.compress(info_record(date), 1, mtime=0)
        yield head
        written = len(head)
        for page, url, payload, refers_to in pages:
            payload = payload or b""
            record = gzip.compress(record_of(page, url, payload, refers_to, date), 1, mtime=0)
            entries.append(Entry(page, url, refers_to is not None, digest_of(payload), written, len(record)))
            yield record
            written += len(record)
            if written >= ARCHIVE_BYTES:
                break

    def listed() -> Iterator[bytes]:
        yield json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All pages"}).encode() + b"\n"
        for entry in entries:
            yield json.dumps({"id": _name(entry.page), "url": _target(entry.url), "ts": date}).encode() + b"\n"

    system, place = _locate(path)
    stamp = re.sub(r"\D", "", date)[:14]
    with system.open_output_stream(place) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as archive:
        resources = [_add_member(archive, WARC_MEMBER, records())]
        index = sorted(_index_line(entry, stamp).encode() for entry in entries)
        resources += [_add_member(archive, INDEX_MEMBER, index), _add_member(archive, PAGES_MEMBER, listed())]
        package = {"profile": "data-package", "wacz_version": "1.1.1", "created": date, "software": "ledgerlens",
                   "resources": resources}
        described = _add_member(archive, PACKAGE_MEMBER, [json.dumps(package, indent=2).encode()])
        _add_member(archive, PACKAGE_DIGEST_MEMBER, [json.dumps({"path": PACKAGE_MEMBER, "hash": described["hash"]}).encode()])
    return len(entries)


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write every page as a WARC record; returns (archive, records), one row for each archive.

    ``pages`` has (id, url, payload), the payload as binary; other columns are
    ignored and NULL counts as empty.  Of the pages with equal payloads of at
    least ``least_bytes``, the one with the smallest id is a response and the
    others revisit it.  Rows with a NULL id and rows that repeat the smallest
    id are responses too.  ``folder`` must be reachable by all executors; a
    task that is run again writes archives of its own, and only those listed
    in the result are complete.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce("payload", F.lit(b""))
    keys = pages.where(F.octet_length(payload) >= least_bytes).where("id is not null").select(
        "id", F.sha2(payload, 256).alias("digest"))
    first = keys.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last")).where(
        "refers_to < last").select("digest", "refers_to")
    revisits = keys.join(first, "digest").where("id > refers_to").select("id", "refers_to").distinct()
    rows = pages.select("id", "url", "payload").join(revisits, "id", "left").select("id", "url", "payload", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for head in waiting:
            path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
            count = _write_archive(path, _chain(head, waiting), date)
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count])], ["archive", "records"])

    return rows.mapInArrow(write, "archive string, records long").checkpoint()


def _chain(head: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield head
    yield from rest


def read_archive(path: str) -> Iterator[tuple]:
    """The records of an archive, each read from its own byte range."""
    system, place = _locate(path)
    with system.open_input_file(place) as file:
        members = {member.name: member for member in stored_members(file)}
        for name, index in members.items():
            if name.startswith("indexes/"):
                records = members[WARC_MEMBER]
                for line in file.read_at(index.size, index.offset).splitlines():
                    entry = json.loads(line.split(b" ", 2)[2])
                    yield parse_record(gzip.decompress(
                        file.read_at(int(entry["length"]), records.offset + int(entry["offset"]))))


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives listed in the column ``archive``.

    Returns (id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload).  The payload of a revisit is NULL, its length and digest are
    those of the page it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows: list[tuple] = []
                for row in read_archive(path):
                    rows.append(row)
                    if len(rows) == RECORDS_IN_BATCH:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    return archives.select("archive").mapInArrow(
        read, "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
              "payload binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), RECORD)],
                                      schema=RECORD)
