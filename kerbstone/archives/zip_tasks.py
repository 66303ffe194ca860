"""Low-level zip reading and writing, run on Arrow batches inside Spark tasks."""

from __future__ import annotations

import errno
import hashlib
import io
import lzma
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

Batches = Iterable[pa.RecordBatch]

# Encoding for entry names that are not flagged as UTF-8.
LEGACY_ENCODING = "euc-kr"
BATCH_BYTES = 32 << 20
COPY_BYTES = 8 << 20
# Estimated bytes per entry, excluding name and content, so empty files count toward batch size.
ENTRY_OVERHEAD = 256

UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# Errors caused by an invalid or conflicting file name, as opposed to retryable failures.
NAME_CONFLICTS = (errno.EEXIST, errno.EISDIR, errno.ENOTDIR, errno.ENAMETOOLONG)

ENTRY = pa.schema(
    {
        "entry_index": pa.int32(),
        "entry_path": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "content_id": pa.string(),
        "chunk_index": pa.int32(),
        "content": pa.binary(),
        "error": pa.string(),
    }
)

# Zip record layouts. A field with all bits set means the value is in the matching ZIP64 field.
DIRECTORY_HEADER = "<4s6H3I5H2I"
ZIP64_EXTRA = "<2H3Q"
ZIP64_END = "<4sQ2H2I4Q"
ZIP64_LOCATOR = "<4sIQI"
END = "<4s4H2IH"
ZIP64_VERSION = 45
MADE_ON_UNIX = 3 << 8
FIRST_DOS_DATE = 0x21


def decode_uploads(
    batches: Batches, chunk_bytes: int, with_content: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each upload's `content` with the `ENTRY` columns, one row per entry and per chunk."""
    for batch in batches:
        uploads = batch.drop_columns("content")
        upload_indices, rows, buffered_bytes = [], [], 0
        for upload_index, content in enumerate(batch["content"]):
            for row in _iter_entry_rows(
                content.as_py() or b"", chunk_bytes, with_content
            ):
                if (
                    rows
                    and buffered_bytes + len(row.get("content") or b"") > BATCH_BYTES
                ):
                    yield _append_entry_columns(uploads.take(upload_indices), rows)
                    upload_indices, rows, buffered_bytes = [], [], 0
                upload_indices.append(upload_index)
                rows.append(row)
                buffered_bytes += len(row.get("content") or b"") + ENTRY_OVERHEAD
        if rows:
            yield _append_entry_columns(uploads.take(upload_indices), rows)


def _append_entry_columns(uploads: pa.RecordBatch, rows: list[dict]) -> pa.RecordBatch:
    entries = pa.RecordBatch.from_pylist(rows, ENTRY)
    return pa.record_batch(
        uploads.columns + entries.columns, uploads.column_names + ENTRY.names
    )


def _iter_entry_rows(
    content: bytes, chunk_bytes: int, with_content: bool
) -> Iterator[dict]:
    """Decompress each entry in a single pass, yielding chunk rows and then metadata rows.

    Metadata rows are emitted only if every entry is valid, so chunks from an upload that fails
    midway are never referenced.
    """
    entries = []
    upload_hash = hashlib.sha256(content).hexdigest()[:32]
    try:
        archive = zipfile.ZipFile(
            io.BytesIO(content), metadata_encoding=LEGACY_ENCODING
        )
        # A truncated upload can end in a complete nested archive; don't mistake it for the upload.
        if min(
            (entry.header_offset for entry in archive.infolist()),
            default=archive.start_dir,
        ):
            raise zipfile.BadZipFile("the archive does not begin where the upload does")
        for index, entry in enumerate(archive.infolist()):
            entry_keys = {
                "entry_path": entry.orig_filename,
                "content_id": f"{upload_hash}-{index}",
            }
            digest = hashlib.sha256()
            for chunk_index, chunk in enumerate(
                _decompress_entry(archive, entry, chunk_bytes)
            ):
                digest.update(chunk)
                if with_content:
                    yield {**entry_keys, "chunk_index": chunk_index, "content": chunk}
            metadata = {"size_bytes": entry.file_size, "sha256": digest.hexdigest()}
            entries.append({**entry_keys, **metadata, "entry_index": index})
    except UNREADABLE as error:
        entries = [{"error": f"{type(error).__name__}: {error!s:.200}"}]
    yield from entries or [{}]


def _decompress_entry(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, chunk_bytes: int
) -> Iterator[bytes]:
    size = 0
    with archive.open(entry) as stream:
        while chunk := stream.read(chunk_bytes):
            size += len(chunk)
            yield chunk
    if size != entry.file_size:
        raise zipfile.BadZipFile(f"{entry.filename!r} is shorter than declared")


def _iter_files(batches: Batches) -> Iterator[dict]:
    """Yield each file's metadata with a `chunks` iterator, to be consumed before the next file.

    Input must be sorted as by `repartition_in_file_order`. Chunks with no preceding metadata row
    belong to overwritten files and are skipped.
    """

    def iter_chunks(file: dict, rows: Iterator[dict]) -> Iterator[bytes]:
        size = 0
        for index, duplicates in groupby(rows, itemgetter("chunk_index")):
            if index is not None:
                yield (chunk := next(duplicates)["content"])
                size += len(chunk)
        if size != file["size_bytes"]:
            raise ValueError(f"only {size} bytes of {file['entry_path']!r} are stored")

    all_rows = (row for batch in batches for row in batch.to_pylist())
    for _, rows in groupby(
        all_rows, itemgetter("dst_path", "entry_path", "content_id")
    ):
        if (file := next(rows))["chunk_index"] is None:
            yield {**file, "chunks": iter_chunks(file, rows)}


def write_files(batches: Batches, root: str) -> Iterator[pa.RecordBatch]:
    """Write each file to its `relative_path` under `root` and yield the rejected files."""
    for file in _iter_files(batches):
        try:
            with _open_atomic_output(f"{root}/{file['relative_path']}") as target:
                target.writelines(file["chunks"])
        except OSError as error:
            if error.errno not in NAME_CONFLICTS:
                raise
            error_row = (
                file["dst_path"],
                file["entry_path"],
                errno.errorcode[error.errno],
            )
            yield from _rows_to_batches([error_row], "dst_path", "entry_path", "error")


def write_parts(batches: Batches, parts_dir: str) -> Iterator[pa.RecordBatch]:
    """Write each part of a folder as a zip file, using the final path if there is only one part."""
    written_parts = []
    for part_key, files in groupby(
        _iter_files(batches), itemgetter("dst_path", "archive", "part", "parts")
    ):
        folder, archive_path, part_index, num_parts = part_key
        path = archive_path if num_parts == 1 else f"{parts_dir}/{uuid.uuid4().hex}.zip"
        with _open_atomic_output(path) as target, zipfile.ZipFile(
            target, "w"
        ) as zip_file:
            for file in files:
                entry = zipfile.ZipInfo()
                entry.filename, entry.file_size = file["entry_name"], file["size_bytes"]
                entry.compress_type, entry.external_attr = (
                    zipfile.ZIP_DEFLATED,
                    0o100644 << 16,
                )
                with zip_file.open(entry, "w") as stream:
                    stream.writelines(file["chunks"])
            written_parts.append(
                (folder, archive_path, part_index, path, target.tell())
            )
    yield from _rows_to_batches(
        written_parts, "dst_path", "archive", "part", "path", "entry_bytes"
    )


def finish_archives(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge multi-part archives and yield the part count for every archive."""
    for batch in batches:
        results = []
        for folder in batch.to_pylist():
            archive_path = folder["archive"]
            parts = folder["parts"]
            if parts[0]["path"] != archive_path:
                with _open_atomic_output(archive_path) as target:
                    target.writelines(_merge_zip_parts(parts))
            results.append((folder["dst_path"], archive_path, len(parts)))
        yield from _rows_to_batches(results, "dst_path", "archive", "parts")


def _merge_zip_parts(parts: list[dict]) -> Iterator[bytes]:
    """Yield each part's entries unchanged, then one central directory with updated offsets."""
    for part in parts:
        with _open_input(part["path"]) as source:
            entry_stream = source.get_stream(0, part["entry_bytes"])
            yield from iter(partial(entry_stream.read, COPY_BYTES), b"")
    offset = num_entries = directory_size = 0
    for part in parts:
        with _open_input(part["path"]) as source, zipfile.ZipFile(source) as archive:
            records = [
                _build_directory_record(entry, offset) for entry in archive.infolist()
            ]
        yield b"".join(records)
        offset += part["entry_bytes"]
        num_entries += len(records)
        directory_size += sum(map(len, records))
    header_fields = (struct.calcsize(ZIP64_END) - 12, ZIP64_VERSION, ZIP64_VERSION)
    yield struct.pack(
        ZIP64_END,
        b"PK\6\6",
        *header_fields,
        0,
        0,
        num_entries,
        num_entries,
        directory_size,
        offset,
    )
    yield struct.pack(ZIP64_LOCATOR, b"PK\6\7", 0, offset + directory_size, 1)
    yield struct.pack(END, b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)


def _build_directory_record(entry: zipfile.ZipInfo, part_offset: int) -> bytes:
    name = entry.orig_filename.encode()
    zip64_sentinel = 0xFFFFFFFF
    offset = entry.header_offset + part_offset
    extra = struct.pack(
        ZIP64_EXTRA, 1, 24, entry.file_size, entry.compress_size, offset
    )
    versions = (MADE_ON_UNIX | ZIP64_VERSION, ZIP64_VERSION)
    metadata = (entry.flag_bits, entry.compress_type, 0, FIRST_DOS_DATE, entry.CRC)
    sizes = (zip64_sentinel, zip64_sentinel, len(name), len(extra), 0)
    attrs_and_offset = (0, 0, entry.external_attr, zip64_sentinel)
    header = struct.pack(
        DIRECTORY_HEADER, b"PK\1\2", *versions, *metadata, *sizes, *attrs_and_offset
    )
    return header + name + extra


def list_shares(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Decompress, verify and list the entries in each split of an archive's central directory."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open_input(split["archive"]) as source, zipfile.ZipFile(
            source
        ) as archive:
            entries, results = archive.infolist(), []
            start, end = (
                len(entries) * (split["part"] + n) // split["parts"] for n in (0, 1)
            )
            for entry in entries[start:end]:
                with archive.open(entry) as stream:
                    digest = hashlib.file_digest(stream, "sha256").hexdigest()
                    results.append(
                        (split["dst_path"], entry.orig_filename, stream.tell(), digest)
                    )
        yield from _rows_to_batches(
            results, "dst_path", "entry_name", "size_bytes", "sha256"
        )


def _rows_to_batches(rows: list[tuple], *names: str) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.record_batch([pa.array(column) for column in zip(*rows)], list(names))


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    folder, _, name = uri.rpartition("/")
    fs, path = FileSystem.from_uri(
        quote(folder, safe=":/@").replace("s3a://", "s3://", 1)
    )
    return fs, f"{path}/{name}"


def _open_input(uri: str) -> BinaryIO:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[BinaryIO]:
    """Write to a temp file and rename it, so failed or retried tasks leave no partial output."""
    fs, path = _resolve_uri(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(folder)
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as target:
            yield target
        fs.move(temp_path, path)
    except Exception:
        if fs.get_file_info(temp_path).is_file:
            fs.delete_file(temp_path)
        raise
