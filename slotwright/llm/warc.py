"""Web pages as Zstandard-compressed WARC archives, written and read back.

An archive begins with a skippable frame that holds the compression
dictionary; after it comes one frame per record, so a reader can start at any
record.  Pages with equal payloads are stored once: the others are revisit
records that name the stored one.
"""

from __future__ import annotations

import re
import struct
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from urllib.parse import quote
from uuid import UUID, uuid4

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.runtime import checkpoint_dir, materialize

LEAST_REVISIT_BYTES = 1000
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLE = 1000  # pages, about; the dictionary only affects size
SAMPLE_CHARS = 8000  # of each of them
ARCHIVE_BYTES = 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length", "WARC-Payload-Digest"}


class BrokenArchive(ValueError):
    """An archive whose frames, headers, lengths or digests do not agree."""


def record_id(page_id: int | None) -> str:
    """A UUID URI that carries the page's 64-bit id, or marks that there is none."""
    low = 0 if page_id is None else page_id & (1 << 64) - 1
    free_form = 0x8 << 76 | 0x2 << 62 | (page_id is None) << 64
    return f"<urn:uuid:{UUID(int=low >> 32 << 96 | free_form | low & 0xFFFFFFFF)}>"


def page_of(record: str) -> int | None:
    value = UUID(record.strip("<>")).int
    low = value >> 96 << 32 | value & 0xFFFFFFFF
    return None if value >> 64 & 1 else low - (1 << 64) if low >> 63 else low


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on sample payloads, or made of them where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        content = b"".join(samples)[:DICTIONARY_BYTES] + b"WARC/1.1\r\nWARC-Type: response\r\n"
        return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or without its payload a revisit record when `refers_to` names another page."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else f"urn:page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}"]
    if revisit:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode().split("\r\n")
    return first, dict(line.split(": ", 1) for line in lines)


def parse_record(record: bytes) -> tuple:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of a record, after checking it."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not found or not version.startswith("WARC/1.") or not REQUIRED <= fields.keys():
        raise BrokenArchive(f"bad record head: {head[:200]!r}")
    size = int(fields["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise BrokenArchive(f"{fields['WARC-Record-ID']}: the block does not have {size} bytes")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(_fields(http)[1]["Content-Length"])
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or sha1(payload).digest() != digest):
        raise BrokenArchive(f"{fields['WARC-Record-ID']}: the payload does not match its length or digest")
    return (page_of(fields["WARC-Record-ID"]), length, digest.hex(), fields["WARC-Type"],
            page_of(fields["WARC-Refers-To"]) if revisit else None)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def _write(frames: Iterator[pd.DataFrame], folder: str, dictionary: bytes, raw: bool, date: str) -> Iterator[pd.DataFrame]:
    kind = zstandard.DICT_TYPE_RAWCONTENT if raw else zstandard.DICT_TYPE_FULLDICT
    compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=kind),
                                        write_checksum=True).compress
    files, place = _open(folder)
    out, written = None, []
    for f in frames:
        for page_id, url, html, refers_to in zip(f.page_id, f.url, f.html, f.refers_to):
            if out is None:
                # a retried task writes other names, and only those of the attempt that counts are returned
                written.append(f"{uuid4()}.warc.zst")
                out = files.open_output_stream(f"{place}/{written[-1]}", compression=None)
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            out.write(compress(make_record(None if pd.isna(page_id) else int(page_id), url,
                                           (html or "").encode("utf-8", "surrogatepass"),
                                           None if pd.isna(refers_to) else int(refers_to), date)))
            if out.tell() >= ARCHIVE_BYTES:
                out.close()
                out = None
    if out is not None:
        out.close()
    yield pd.DataFrame({"file": pd.Series(written, dtype=object)})


def read_records(stream, chunk: int = 32 << 10) -> Iterator[bytes]:
    """The records of an archive stream, one frame at a time, with the dictionary from its first frame."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise BrokenArchive("the archive does not begin with a dictionary frame")
    content = stream.read(size)
    if content[:4] == zstandard.FRAME_HEADER:
        content = zstandard.ZstdDecompressor().decompress(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
    data = stream.read(chunk)
    while data:
        frame, record = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise BrokenArchive("the archive ends within a frame")
            record.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(chunk)
        yield b"".join(record)
        data = data or stream.read(chunk)


def _read(frames: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    files, place = _open(folder)
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    for f in frames:
        for name in f.file:
            with files.open_input_stream(f"{place}/{name}", compression=None) as stream:
                rows = []
                for record in read_records(stream):
                    rows.append(parse_record(record))
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write `pages` (page_id, url, html) as archives into `folder`, which all executors reach; returns their names.

    A null html is an empty payload.  Of equal payloads of at least 1000 bytes
    the page with the largest id is a response and the others revisit it;
    repeated rows of that page are all responses.  Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.withColumn("digest", F.when(F.length(payload) >= LEAST_REVISIT_BYTES, F.sha1(payload)))
    stored = (pages.where("digest is not null").groupBy("digest")
              .agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    share = min(1.0, DICTIONARY_SAMPLE / max(1, pages.count()))
    sample = pages.where("html <> ''").sample(share, 1).select(F.substring("html", 1, SAMPLE_CHARS).alias("html")).collect()
    dictionary = train_dictionary([r.html.encode("utf-8", "surrogatepass") for r in sample])
    files, place = _open(folder)
    files.create_dir(place, recursive=True)
    rows = (pages.join(stored, "digest", "left")
            .withColumn("refers_to", F.when(~F.col("stored_id").eqNullSafe(F.col("page_id")), F.col("stored_id")))
            .select("page_id", "url", "html", "refers_to"))
    return materialize(rows.mapInPandas(
        partial(_write, folder=folder, dictionary=dictionary.as_bytes(), raw=not dictionary.dict_id(),
                date=date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")), "file string"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read the named archives back, checking every record.

    Returns page_id, payload_bytes and payload_digest (of the full payload, also
    for revisits), record_type and refers_to.
    """
    # a set number of partitions: the names are so short that Spark would read all archives in one task
    return archives.repartition(archives.count() or 1, "file").mapInPandas(
        partial(_read, folder=folder),
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the `pages` table beside the session's checkpoints and list what the archives hold."""
    folder = f"{checkpoint_dir(spark)}/warc-{uuid4()}"
    return read_archives(write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder), folder)
