"""Web archives of single records compressed with a shared Zstandard dictionary.

Pages of a site share most of their markup, so a dictionary built from an archive's own
records makes each record small while every record can still be read alone.  A
``.warc.zst`` file starts with a skippable frame that holds the dictionary; each record
follows as a frame of its own.  Records with equal payloads are stored once: later ones
are ``revisit`` records that name the first.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import cut_lineage

SKIPPABLE_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 112_640
# Record bytes from which an archive's dictionary is built, and size at which a new archive starts.
TRAINING_BYTES = 16 << 20
ARCHIVE_BYTES = 1 << 30
LEVEL = 9
READ_BYTES = 1 << 15
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by a path or URI."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", re.sub(r"^file:/+", "file:///", folder)))


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>"


def page_of(identifier: str) -> int | None:
    number = identifier.removeprefix("<urn:page:").removesuffix(">")
    return None if number == "None" else int(number)


def format_record(page: dict, date: str) -> bytes:
    """One WARC record: a response with the payload, or a revisit that refers to its first copy."""
    revisit = page["first_id"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    block = http % page["payload_bytes"] + (b"" if revisit else page["payload"])
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    # A line break in an address would end its header.
    url = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", page["url"] or f"urn:page:{page['page_id']}")
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": record_id(page["first_id"])}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of the records' common parts; a few short records serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES])


def write_archive(out, records: Iterator[bytes], limit: int = ARCHIVE_BYTES) -> int:
    """Write records to an open file until it reaches ``limit`` bytes; returns their number."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    dictionary = build_dictionary(sample)
    content = dictionary.as_bytes()
    out.write(SKIPPABLE_MAGIC.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    written = len(content) + 8
    count = 0
    for record in chain(sample, records):
        frame = compressor.compress(record)
        out.write(frame)
        written += len(frame)
        count += 1
        if written >= limit and count >= len(sample):
            break
    return count


def read_records(source) -> Iterator[bytes]:
    """Every record of an open archive, one frame at a time."""
    head = source.read(8)
    if int.from_bytes(head[:4], "little") != SKIPPABLE_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(source.read(int.from_bytes(head[4:], "little")))
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    data = source.read(READ_BYTES)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(READ_BYTES)
        yield b"".join(parts)
        data = data or source.read(READ_BYTES)


def parse_record(record: bytes) -> dict:
    """Headers by name, the length that the HTTP header states, and the payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return headers | {"payload": payload, "payload_bytes": length}


def mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Payload, its SHA-1 and the first page with the same payload (null for that page itself)."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    read = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"sha1": F.sha1("payload"), "payload_bytes": F.length("payload").cast("bigint")}
    )
    firsts = (
        read.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), F.count("page_id").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    later = F.when(F.col("page_id") > F.col("first_id"), F.col("first_id"))
    return read.join(firsts, "sha1", "left").withColumn("first_id", later)


def write_archives(
    pages: DataFrame, folder: str, min_bytes: int = 0, archived_at: dt.datetime | None = None
) -> DataFrame:
    """Archive every row of ``pages`` under ``folder``; returns ``archive`` and ``records``.

    The payload is ``html`` in UTF-8, empty for null.  Of pages with equal payloads of at
    least ``min_bytes`` bytes, that with the smallest ``page_id`` is the response and the
    others revisit it.  Pages without ``page_id`` are responses.  Tasks write hidden files;
    only those of tasks that ended well are then given their final names, so a lost or
    repeated task leaves no record twice.  An empty table gives no archive.
    """
    date = (archived_at or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        pages = (page for batch in batches for page in batch.to_pylist())
        records = (format_record(page, date) for page in pages)
        system, path = open_folder(folder)
        while first := list(islice(records, 1)):
            system.create_dir(path, recursive=True)
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(f"{path}/_{name}") as out:
                count = write_archive(out, chain(first, records))
            yield pa.RecordBatch.from_pylist([{"archive": name, "records": count}])

    def publish(batches):
        system, path = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                if system.get_file_info(f"{path}/_{name}").type != fs.FileType.NotFound:
                    system.move(f"{path}/_{name}", f"{path}/{name}")
            yield batch

    schema = "archive string, records bigint"
    written = cut_lineage(mark_revisits(pages, min_bytes).mapInArrow(write, schema), "archives")
    return cut_lineage(written.mapInArrow(publish, schema), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the named archives: headers and payload (null for revisits).

    Raises an error where a payload does not have the digest that its header states.
    """

    def read(batches):
        system, path = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with system.open_input_stream(f"{path}/{name}") as source:
                    records = map(parse_record, read_records(source))
                    while rows := list(islice(records, 500)):
                        yield pa.RecordBatch.from_pylist([describe(name, r) for r in rows], schema=fields)

    def describe(name: str, record: dict) -> dict:
        digest = record["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = record["WARC-Type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(record["payload"]).digest()).decode() != digest:
            raise ValueError(f"{name}: {record['WARC-Record-ID']} is damaged")
        return {
            "page_id": page_of(record["WARC-Record-ID"]),
            "url": record["WARC-Target-URI"],
            "record_type": record["WARC-Type"],
            "payload_bytes": record["payload_bytes"],
            "payload_digest": digest,
            "refers_to": page_of(record["WARC-Refers-To"]) if revisit else None,
            "payload": None if revisit else record["payload"],
            "archive": name,
        }

    fields = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("record_type", pa.string()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("refers_to", pa.int64()),
            ("payload", pa.binary()),
            ("archive", pa.string()),
        ]
    )
    columns = (
        "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
        "refers_to bigint, payload binary, archive string"
    )
    # With a number given, Spark doesn't merge the partitions, whose few names look tiny.
    return archives.select("archive").repartition(max(1, archives.count()), "archive").mapInArrow(read, columns)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Archive all pages under ``folder`` and return the records read back from there."""
    return read_archives(write_archives(pages, folder), folder)
