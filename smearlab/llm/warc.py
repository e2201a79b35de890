"""Write pages to WARC files and read WARC files record by record on the executors.

Files are streamed, so task memory does not depend on file size. A root is either a directory mounted on every
executor or a URI for a file system that Arrow supports.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched, groupby
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smearlab.batches import get_num_partitions
from smearlab.sources.folders import resolve_arrow_path, scan_files
from smearlab.sources.workspace import materialize

INDEX_SCHEMA = "file string, offset bigint, length bigint, page_id bigint"
RECORD_SCHEMA = "file string, offset bigint, length bigint, digest string, sound boolean, record_id string, url string"

GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**16
CHUNK_BYTES = 2**13
ROWS_PER_BATCH = 4096
BYTES_PER_TASK = 2**28


class _Record(NamedTuple):
    end: int
    header: bytes
    sound: bool


def write_archives(
    pages_df: DataFrame, root: str, date: str, max_file_bytes: int = 2**30
) -> DataFrame:
    """Write ``page_id, url, html`` to ``.warc.gz`` files in a new root; return each page's ``file, offset, length``.

    Each row becomes one ``resource`` record, dated ``date``, in its own gzip member; nulls are written as empty.
    Files are renamed to their final path only once complete, so task retries leave no partial archives.
    """
    filesystem, base_path = resolve_arrow_path(root)
    if filesystem.get_file_info(base_path).type != pa.fs.FileType.NotFound:
        raise FileExistsError(root)
    filesystem.create_dir(base_path)
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def compress_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int | None, bytes]]:
        bytes_written = 0
        for batch in batches:
            for page in batch.to_pylist():
                member = gzip.compress(
                    format_record(**page, date=date), compresslevel=3, mtime=0
                )
                yield bytes_written // max_file_bytes, page["page_id"], member
                bytes_written += len(member)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        task = TaskContext.get()
        for file_index, members in groupby(
            compress_pages(batches), key=lambda member: member[0]
        ):
            name = f"pages-{task.partitionId():05d}-{file_index:05d}.warc.gz"
            temp_path = f"{base_path}/{name}.{task.taskAttemptId()}.open"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as stream:
                for _, page_id, member in members:
                    yield name, stream.tell(), len(member), page_id
                    stream.write(member)
            filesystem.move(temp_path, f"{base_path}/{name}")

    input_df = pages_df.select("page_id", "url", "html")
    return materialize(
        input_df.mapInArrow(
            lambda batches: _to_batches(write_partition(batches), schema), INDEX_SCHEMA
        )
    )


def format_record(
    page_id: int | None, url: str | None, html: str | None, date: str
) -> bytes:
    """Serialise a page as an uncompressed WARC 1.1 record. The record ID depends only on the page."""
    block = (html or "").encode()
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the ``.warc`` and ``.warc.gz`` files under ``root`` as ``file, size_bytes``."""
    files_df = scan_files(spark, root, recursive=True).select(
        col("file_path").alias("file"), "size_bytes"
    )
    return files_df.where(col("file").rlike(r"\.warc(\.gz)?$"))


def scan_records(spark: SparkSession, root: str) -> DataFrame:
    """Split every archive into records, with the SHA-256 ``digest`` of each record's stored bytes.

    Every byte belongs to exactly one row. ``sound`` is false for a record that fails its checksum and for a corrupt
    byte range up to the next readable record; an empty file yields one such row of length 0.
    """
    filesystem, base_path = resolve_arrow_path(root)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with filesystem.open_input_file(f"{base_path}/{name}") as file:
                reader = io.BufferedReader(file, 2**22)
                yield from (
                    (name, *row)
                    for row in split_records(reader, file.size(), name.endswith(".gz"))
                )

    files_df = list_archives(spark, root)
    files_df = files_df.repartition(
        get_num_partitions(
            spark, files_df.agg(F.sum("size_bytes")).first()[0] or 0, BYTES_PER_TASK
        )
    )
    return files_df.mapInArrow(
        lambda batches: _to_batches(read_partition(batches), schema), RECORD_SCHEMA
    )


def split_records(file: BinaryIO, size: int, compressed: bool) -> Iterator[tuple]:
    """Yield ``offset, length, digest, sound, record_id, url`` for each record and each unreadable byte range."""
    parse, marker = (
        (_parse_gzip_member, GZIP_MAGIC)
        if compressed
        else (_parse_uncompressed_record, WARC_MAGIC)
    )
    start = 0
    while True:
        record = parse(file, start)
        if record is None:
            record_offsets = (
                offset
                for offset in _find_marker_offsets(file, marker, start + 1, size)
                if parse(file, offset)
            )
            record = _Record(next(record_offsets, size), b"", False)
        digest = _hash_range(file, start, record.end, "sha256").hex()
        header_values = (
            _get_header_field(record.header, name)
            for name in (b"WARC-Record-ID", b"WARC-Target-URI")
        )
        yield start, record.end - start, digest, record.sound, *header_values
        if (start := record.end) >= size:
            return


def _parse_gzip_member(file: BinaryIO, start: int) -> _Record | None:
    """Parse the gzip member at ``start``. Return None unless it decompresses, passes its CRC and holds a record."""
    file.seek(start)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    head = b""
    try:
        while not decompressor.eof and (chunk := file.read(CHUNK_BYTES)):
            head += decompressor.decompress(chunk)[: MAX_HEADER_BYTES - len(head)]
    except zlib.error:
        return None
    if not (decompressor.eof and head.startswith(WARC_MAGIC)):
        return None
    return _Record(
        file.tell() - len(decompressor.unused_data), head.partition(BLANK_LINE)[0], True
    )


def _parse_uncompressed_record(file: BinaryIO, start: int) -> _Record | None:
    """Parse the record at ``start``. Return None on a bad header or length; mark it invalid on a digest mismatch."""
    file.seek(start)
    header, separator, _ = file.read(MAX_HEADER_BYTES).partition(BLANK_LINE)
    length = _get_header_field(header, b"Content-Length") or ""
    if not (
        separator
        and header.startswith(WARC_MAGIC)
        and re.fullmatch(r"[0-9]{1,12}", length)
    ):
        return None
    block_start = start + len(header) + len(BLANK_LINE)
    file.seek(block_start + int(length))
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        return None
    algorithm, _, expected_digest = (
        (_get_header_field(header, b"WARC-Block-Digest") or "").lower().partition(":")
    )
    is_valid = True
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = _hash_range(file, block_start, block_start + int(length), algorithm)
        is_valid = expected_digest.rstrip("=") in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
    return _Record(block_start + int(length) + len(BLANK_LINE), header, is_valid)


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"(?i)\n" + name + rb":([^\r\n]*)", header)
    return match[1].decode(errors="replace").strip() if match else None


def _hash_range(file: BinaryIO, start: int, end: int, algorithm: str) -> bytes:
    file.seek(start)
    digest = hashlib.new(algorithm)
    for offset in range(start, end, CHUNK_BYTES):
        digest.update(file.read(min(CHUNK_BYTES, end - offset)))
    return digest.digest()


def _find_marker_offsets(
    file: BinaryIO, marker: bytes, start: int, end: int
) -> Iterator[int]:
    for offset in range(start, end, CHUNK_BYTES):
        file.seek(offset)
        chunk = file.read(CHUNK_BYTES + len(marker) - 1)
        yield from (
            offset + match.start() for match in re.finditer(re.escape(marker), chunk)
        )


def _to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*batch_rows)), schema=schema)
        for batch_rows in batched(rows, ROWS_PER_BATCH)
    )
