"""Write pages to WARC files and hash WARC records directly from storage.

Tasks open the files through Arrow, so a folder may be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime
from itertools import batched, chain, pairwise

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from demandtide.runtime import get_shuffle_partitions, create_small_df
from demandtide.sources.files import Files
from demandtide.sources.scratch import Materializer, stored

# Input split size and read buffer size. A task hashes the records that start within its splits.
SPLIT_BYTES, BUFFER_BYTES = 32 << 20, 4 << 20

# Base size for incremental reads of headers and gzip members.
INITIAL_READ_BYTES = 4096

# Magic bytes of a gzip member and of an uncompressed record.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = rb"WARC/1\.[01]\r\n"
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE)

# Matches a version line, its field and continuation lines, and any trailing partial line that could be a field.
_HEADER_PATTERN = re.compile(
    rb"(%b(?:(?:[\w-]++:|[ \t])[^\r\n\0]*+\r\n)*+)[^\r\n\0]*+" % _VERSION_LINE
)

RECORD_SCHEMA = "file string, offset bigint, length bigint, digest string, record_id string, url string"


def write_warc(pages: DataFrame, folder: str, fetched_at: datetime) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC records and return their ``file``, ``offset`` and ``length``.

    ``folder`` must be new or empty, and ``fetched_at`` is in UTC. Each record is a separate gzip member. Each
    non-empty partition is written to one temporary file and renamed on completion, so task retries are safe.
    Rows are not deduplicated. Null ``html`` becomes an empty block and a null ``url`` becomes ``about:blank``.
    Other columns are ignored, and empty input produces no files.
    """
    files = Files(pages.sparkSession, folder)
    if files.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    folder_uri = files.uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task, (fs, root) = TaskContext.get(), FileSystem.from_uri(folder_uri)
        name = f"part-{task.partitionId():05d}.warc.gz"
        temp_path = f"{root}/_{name}.{task.taskAttemptId()}"
        fs.create_dir(root)
        with fs.open_output_stream(temp_path, compression=None) as file:
            for batch in chain([first_batch], batches):
                locations = {
                    "page_id": batch["page_id"],
                    "file": [name] * len(batch),
                    "offset": [],
                    "length": [],
                }
                for record in batch["record"]:
                    locations["offset"].append(file.tell())
                    locations["length"].append(
                        file.write(
                            gzip.compress(record.as_py(), compresslevel=6, mtime=0)
                        )
                    )
                yield pa.record_batch(locations)
        fs.move(temp_path, f"{root}/{name}")

    records = pages.select(
        F.col("page_id").cast("bigint"),
        _build_resource_record(fetched_at).alias("record"),
    )
    return stored(
        records.mapInArrow(
            write_partition, "page_id bigint, file string, offset bigint, length bigint"
        )
    )


def hash_records(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    store: Materializer = stored,
) -> DataFrame:
    """Return each record in the ``.warc`` and ``.warc.gz`` files under ``folder`` with the SHA-256 of its stored bytes.

    A record starts with a version line, either uncompressed or at the start of a gzip member. Its declared end is
    used if valid: the gzip checksum matches, or an empty line follows the ``Content-Length`` bytes of content.
    Headers embedded in its payload are therefore part of the record. A corrupt record extends to the next header
    instead, so later records are unaffected. Bytes between records form a row with a null ``record_id``, so every
    byte belongs to exactly one row, regardless of how the file is split.

    ``file`` is relative to the folder, and hidden files are included. Empty files and empty or missing folders
    produce no rows.
    """
    folder_uri = Files(spark, folder).uri(folder)
    schema = to_arrow_schema(StructType.fromDDL(f"{RECORD_SCHEMA}, start bigint"))

    def scan_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{split['file']}") as file:
                for records in batched(
                    _iter_records(
                        _BufferedReader(file),
                        split["start"],
                        split["start"] + split_bytes,
                    ),
                    10_000,
                ):
                    yield pa.RecordBatch.from_pylist(
                        [record | split for record in records], schema
                    )

    sizes = _list_file_sizes(folder_uri)
    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes)))
    splits = create_small_df(spark, sizes.items(), "file string, size bigint").select(
        "file", starts.alias("start")
    )
    records_df = splits.repartition(
        get_shuffle_partitions(spark), "file", "start"
    ).mapInArrow(scan_splits, from_arrow_schema(schema))
    if max(sizes.values(), default=0) <= split_bytes:
        return records_df.drop("start")

    # A split that starts mid-record can mistake embedded headers for records. Drop rows covered by preceding splits.
    records_df = store(records_df)
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_offsets = records_df.groupBy("file", "start").agg(
        F.max(F.col("offset") + F.col("length")).alias("reach")
    )
    covered_offsets = end_offsets.select(
        "file", "start", F.max("reach").over(preceding_splits).alias("covered")
    )
    return (
        records_df.join(covered_offsets, ["file", "start"])
        .where("offset >= coalesce(covered, 0)")
        .drop("start", "covered")
    )


def _list_file_sizes(folder_uri: str) -> dict[str, int]:
    """Return the sizes of non-empty WARC files by path. Spark's listing would skip names starting with ``_`` or ``.``."""
    fs, root = FileSystem.from_uri(folder_uri)
    return {
        info.path.removeprefix(root).lstrip("/"): info.size
        for info in fs.get_file_info(
            FileSelector(root, allow_not_found=True, recursive=True)
        )
        if info.is_file
        and info.size
        and info.base_name.lower().endswith((".warc", ".warc.gz"))
    }


def _build_resource_record(fetched_at: datetime) -> Column:
    block = F.coalesce("html", F.lit(""))
    id_hash = F.md5(F.to_json(F.struct("page_id", "url")))
    fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "WARC-Date": F.lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(
            F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit("about:blank")
        ),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    header = (F.concat(F.lit(f"{field}: "), value) for field, value in fields.items())
    return F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *header, F.lit(""), block, F.lit("\r\n")
    ).cast("binary")


class _BufferedReader:
    """A reader that scans a file one buffer at a time and serves reads within that buffer from memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._buffer_start = 0
        self._buffer = b""

    def read(self, offset: int, n_bytes: int) -> bytes:
        start = offset - self._buffer_start
        if 0 <= start <= len(self._buffer) - n_bytes:
            return self._buffer[start : start + n_bytes]
        return self._file.read_at(n_bytes, offset) if offset < self.size else b""

    def marks(self, start: int, stop: int) -> Iterator[int]:
        """Yield candidate record start offsets in ``[start, stop)``."""
        for offset in range(start, min(stop, self.size), BUFFER_BYTES):
            n_bytes = min(BUFFER_BYTES, stop - offset)
            self._buffer_start, self._buffer = offset, self.read(
                offset, n_bytes + INITIAL_READ_BYTES
            )
            yield from [
                offset + match.start()
                for match in _RECORD_START_PATTERN.finditer(self._buffer)
                if match.start() < n_bytes
            ]


def _iter_records(reader: _BufferedReader, start: int, stop: int) -> Iterator[dict]:
    """Yield a row for each record starting in ``[start, stop)`` and for any non-record bytes that follow it."""
    for (offset, header), (end, _) in pairwise(
        _iter_record_boundaries(reader, start, stop)
    ):
        checksum = hashlib.sha256()
        for chunk_start in range(offset, end, BUFFER_BYTES):
            checksum.update(
                reader.read(chunk_start, min(BUFFER_BYTES, end - chunk_start))
            )
        fields = {
            "record_id": _get_header_field(header, b"WARC-Record-ID"),
            "url": _get_header_field(header, b"WARC-Target-URI"),
        }
        yield {
            "offset": offset,
            "length": end - offset,
            "digest": checksum.hexdigest(),
            **fields,
        }


def _iter_record_boundaries(
    reader: _BufferedReader, start: int, stop: int
) -> Iterator[tuple[int, bytes | None]]:
    """Yield the start offset and header (if any) of each row in a split, followed by the final end offset."""
    if start and not any(
        _parse_record(reader, offset)[0] for offset in reader.marks(start, stop)
    ):
        return
    validated_end = None if start else 0
    for offset in reader.marks(start, reader.size):
        header, end = _parse_record(reader, offset)
        if header and validated_end and offset < validated_end:
            validated_end = max(validated_end, end or 0)
        elif header:
            if validated_end not in (None, offset):
                yield validated_end, None
            yield offset, header
            if offset >= stop:
                return
            validated_end = end
    if validated_end not in (None, reader.size):
        yield validated_end, None
    yield reader.size, None


def _parse_record(
    reader: _BufferedReader, offset: int
) -> tuple[bytes | None, int | None]:
    """Return the readable part of the header at ``offset`` and the record's end offset, if valid."""
    data = reader.read(offset, INITIAL_READ_BYTES)
    if data.startswith(_GZIP_MAGIC):
        return _parse_gzip_member(reader, offset)
    while _is_partial_header(data) and offset + len(data) < reader.size:
        data = reader.read(offset, 2 * len(data))
    header = _HEADER_PATTERN.match(data)[1]
    length_match = re.search(rb"(?im)^Content-Length: *(\d{1,18}) *\r$", header)
    end = length_match and offset + len(header) + len(b"\r\n") + int(length_match[1])
    return header, end + 4 if end and reader.read(end, 4) == b"\r\n\r\n" else None


def _parse_gzip_member(
    reader: _BufferedReader, offset: int
) -> tuple[bytes | None, int | None]:
    """Parse a gzip member for :func:`_parse_record`, keeping only the header in memory."""
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    compressed = b""
    with suppress(zlib.error):
        while not decompressor.eof and (compressed or offset < reader.size):
            if not compressed:
                compressed = reader.read(offset, 16 * INITIAL_READ_BYTES)
                offset += len(compressed)
            if _is_partial_header(prefix):
                # Decompress in small chunks to recover the header even if the data just after it is corrupt.
                prefix += decompressor.decompress(compressed, max(len(prefix), 128))
            elif _HEADER_PATTERN.match(prefix):
                decompressor.decompress(compressed, BUFFER_BYTES)
            else:
                break
            compressed = decompressor.unconsumed_tail
    header = _HEADER_PATTERN.match(prefix)
    return header and header[1], (
        offset - len(decompressor.unused_data) if decompressor.eof else None
    )


def _is_partial_header(data: bytes) -> bool:
    """Return whether ``data`` could be an incomplete header that more bytes would extend."""
    header = _HEADER_PATTERN.match(data)
    return (
        len(data) < len(b"WARC/1.1\r\n")
        or bool(header)
        and header.end() >= len(data) - 1
    )


def _get_header_field(header: bytes | None, name: bytes) -> str | None:
    match = re.search(rb"(?im)^%b: *([^\r\n]*)" % name, header or b"")
    return match and match[1].decode(errors="replace")
