"""Zstandard-compressed WARC archives of web pages: writing, and a validating reader.

An archive starts with a skippable frame that holds the compression dictionary;
then each record is a frame of its own, so a reader keeps one record in memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepcast.functions.shipping import ship_with_tasks
from prepcast.llm.tables import stored
from prepcast.settings import run_dir

# First bytes of the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
# Payload bytes a dictionary is learned from, its size, and bytes of an archive.
SAMPLE_BYTES, DICTIONARY_BYTES, ARCHIVE_BYTES = 1 << 20, 1 << 14, 1 << 28
CHUNK = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str):
    """File system and path of a URI as Spark writes it: local ones with a single slash, S3 as ``s3a``."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", path)))


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the cluster's default file system if it names none."""
    if "://" in path:
        return path
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def page_record(page_id, url: str | None, payload: bytes, size: int, digest: str, revisits) -> bytes:
    """One WARC record: the response, or a revisit that refers to page ``revisits``.

    A revisit keeps the HTTP header, which gives the payload's full length, and
    leaves the payload out. Control characters and blanks in the url are escaped.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisits is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if revisits is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisits is not None:
        head += [f"WARC-Refers-To: <urn:page:{revisits}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += [
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def learn_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary for ``records``; empty if they are too few to learn from."""
    import zstandard

    if len(records) < 16:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(out, records: Iterator[bytes], most_bytes: int = ARCHIVE_BYTES) -> tuple[int, int]:
    """Write records to ``out`` until it holds ``most_bytes``; returns their number and the bytes."""
    import zstandard

    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = learn_dictionary(first)
    written = n = 0
    if dictionary:
        written += out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    while first:
        written += out.write(packer.compress(first.pop(0)))
        n += 1
    while written < most_bytes and (record := next(records, None)) is not None:
        written += out.write(packer.compress(record))
        n += 1
    return n, written


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` rows as archives in ``folder``; returns ``path, records, bytes``.

    Null html is an empty payload; a null url is left out. Among pages with equal
    payloads of at least ``revisit_from`` bytes the smallest page_id is the
    response and the others revisit it; rows that repeat that page_id are responses
    too. Other columns are ignored.

    The returned table is the archives' list of contents: files of tasks that
    failed or ran twice are not in it. ``folder`` must be one all executors see.
    """
    folder = _qualified(pages.sparkSession, folder)
    html = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    copies = (
        own.groupBy("digest", F.octet_length("html").alias("size"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where((F.col("n") > 1) & (F.col("size") >= revisit_from))
        .select("digest", "first_id")
    )
    revisits = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    rows = own.join(copies, "digest", "left").select("page_id", "url", "html", revisits.alias("revisits"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, text, first = (column[i].as_py() for column in batch.columns)
                payload = text.encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                yield page_record("" if page_id is None else page_id, url, payload, len(payload), digest, first)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = records(batches)
        files, base = _open(folder)
        files.create_dir(base, recursive=True)
        while (record := next(waiting, None)) is not None:
            def again(first=record):
                yield first
                yield from waiting

            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{base}/{name}", compression=None) as out:
                n, size = write_archive(out, again())
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n], "bytes": [size]})

    return stored(rows.mapInArrow(write, "path string, records long, bytes long"), "archives")


def _frames(source) -> Iterator[bytes]:
    """The content of each frame of an open archive, after loading its dictionary."""
    import zstandard

    head = source.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", head[4:])[0]
        content = source.read(size)
        if len(content) < size:
            raise ValueError("the dictionary frame is cut short")
        if content[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary itself may be compressed
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
        head = b""
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    rest = head
    while rest or (rest := source.read(CHUNK)):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := source.read(CHUNK)):
                raise ValueError("the last frame is cut short")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def parse_record(content: bytes) -> dict:
    """The fields of one record, after checking its header, lengths and payload digest."""
    head, blank, body = content.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not blank or not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        raise ValueError("a frame does not start with a WARC header")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    missing = {"warc-type", "warc-record-id", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"a record lacks {sorted(missing)}")
    size = int(fields["content-length"])
    if len(body) != size + 4 or body[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block has not the {size} bytes that its header gives")
    http, _, payload = body[:size].partition(b"\r\n\r\n")
    full = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response":
        if full and int(full[1]) != len(payload):
            raise ValueError(f"{fields['warc-record-id']}: the payload has {len(payload)} bytes, not {int(full[1])}")
        if digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{fields['warc-record-id']}: the payload does not match its digest")
    page = lambda name: fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None
    return {
        "page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"), "payload_digest": digest,
        "payload_bytes": int(full[1]) if full else len(payload), "payload": payload,
    }


RECORD = "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Every record of the archives whose ``path`` is listed, one row each (see ``RECORD``).

    Each archive is read by one task, frame by frame. A damaged frame, header,
    length or digest stops the job with the file's path. No archives, no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(part.split()[0], kinds.get(part.split()[0], pa.string())) for part in RECORD.split(", ")])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = _open(path)
                rows, size = [], 0
                with files.open_input_stream(name, compression=None) as source:
                    try:
                        for frame in _frames(source):
                            rows.append(parse_record(frame))
                            size += len(frame)
                            if size > 1 << 23 or len(rows) == 2_000:
                                yield pa.RecordBatch.from_pylist(rows, schema)
                                rows, size = [], 0
                    except ValueError as error:
                        raise ValueError(f"{path}: {error}") from error
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = max(1, min(archives.count(), 10_000))
    return archives.select("path").repartition(files).mapInArrow(read, RECORD)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives below the shared folder."""
    return run_dir(spark, "warc")


ship_with_tasks(__name__)
