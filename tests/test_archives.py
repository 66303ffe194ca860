from __future__ import annotations

import io
import warnings
import zipfile
from collections import Counter
from hashlib import sha256
from pathlib import Path
from posixpath import dirname
from random import Random

import pyarrow.parquet as pq
import pytest

from kerbstone.archives.contents import ArchiveContents
from kerbstone.archives.export import export_files
from kerbstone.archives.pack import list_archive_entries, pack_folders
from kerbstone.archives.unpack import ArchiveStore, build_upload_report
from kerbstone.plans import archives
from tests.support import (
    NOW,
    assert_rows_equal,
    make_df,
    relative_time,
    collect_sorted_rows,
)


def sha256_hex(content: bytes) -> str:
    return sha256(content).hexdigest()


def make_zip(*entries: tuple[str, bytes], method: int = zipfile.ZIP_STORED) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in entries:
            archive.writestr(name, content, method)
    return buffer.getvalue()


def make_uploads_df(spark, *contents: bytes | None):
    return make_df(
        spark, "zip_uploads", [(n, NOW, "in/box", c) for n, c in enumerate(contents)]
    )


def classify_entry(name: str) -> str:
    if name.endswith("/") or name.startswith("__MACOSX"):
        return "skipped"
    return "unsafe" if name.startswith("/") or ".." in name.split("/") else "file"


@pytest.fixture(scope="module")
def sample(sample_dir) -> list[tuple]:
    """Extract the sample archives in upload order as (id, folder, entries or None if corrupt)."""
    table = pq.read_table(f"{sample_dir}/zip_uploads.parquet")
    unpacked = []
    for upload in sorted(
        table.to_pylist(), key=lambda u: (u["uploaded_at"], u["upload_id"])
    ):
        try:
            archive = zipfile.ZipFile(
                io.BytesIO(upload["content"]), metadata_encoding="euc-kr"
            )
            entries = [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
        except zipfile.BadZipFile:
            entries = None
        unpacked.append((upload["upload_id"], upload["dst_path"], entries))
    return unpacked


def sample_files(uploads: list[tuple]) -> list[tuple]:
    return [
        (upload_id, index, folder, name, content)
        for upload_id, folder, entries in uploads
        for index, (name, content) in enumerate(entries or [])
        if classify_entry(name) == "file"
    ]


def test_sample_report(spark, sample_dir, sample):
    expected = []
    for upload_id, _, entries in sample:
        if entries is None:
            expected.append((upload_id, "failed", None, None, None, None))
            continue
        entry_counts = Counter(classify_entry(name) for name, _ in entries)
        size = sum(
            len(content) for name, content in entries if classify_entry(name) == "file"
        )
        expected.append(
            (
                upload_id,
                "success",
                entry_counts["file"],
                entry_counts["skipped"],
                entry_counts["unsafe"],
                size,
            )
        )
    assert_rows_equal(archives.archive_upload_report(spark, sample_dir), expected)


def test_sample_unpack_and_pack(spark, sample_dir, sample):
    files = sample_files(sample)
    latest_by_path = {
        (folder, name): (upload_id, data) for upload_id, _, folder, name, data in files
    }
    assert_rows_equal(
        archives.archive_unpack(spark, sample_dir),
        [
            (*path, upload_id, len(data), sha256_hex(data))
            for path, (upload_id, data) in latest_by_path.items()
        ],
    )
    assert_rows_equal(
        archives.archive_pack(spark, sample_dir),
        [
            (folder, f"{folder.split('/')[-1]}/{name}", len(data), sha256_hex(data))
            for (folder, name), (_, data) in latest_by_path.items()
        ],
    )


def test_sample_keep_duplicates(spark, sample_dir, sample):
    copy_counts, expected = Counter(), []
    for upload_id, index, folder, name, content in sample_files(sample):
        copy_counts[folder, name] += 1
        expected.append(
            (
                upload_id,
                index,
                folder,
                name,
                copy_counts[folder, name],
                sha256_hex(content),
            )
        )
    result_df = archives.archive_unpack_keep_duplicates(spark, sample_dir)
    assert_rows_equal(result_df.drop("stored_path"), expected)
    rows = result_df.collect()
    assert len({(row.dst_path, row.stored_path) for row in rows}) == len(rows)
    for row in rows:
        assert (row.stored_path == row.entry_path) == (row.copy_number == 1)
        assert dirname(row.stored_path) == dirname(row.entry_path)


def test_any_corruption_fails_entire_upload(spark):
    # These archives are intentionally corrupted.
    valid_zip = make_zip(("a", b"first"), ("__MACOSX/b", b"second"))
    nested_zip = make_zip(("inner.zip", valid_zip), ("later", b"x"))
    corrupt_zips = [
        None,
        b"",
        b"not a zip",
        valid_zip[:-1],
        valid_zip.replace(b"second", b"secomd"),
        nested_zip[: nested_zip.index(valid_zip) + len(valid_zip)],
        make_zip(("XX", b"")).replace(b"XX", b"\xff\xff"),
    ]
    expected = [(0, "success", 1, 1, 0, 5), (1, "success", 0, 0, 0, 0)]
    expected += [
        (n, "failed", None, None, None, None) for n in range(2, 2 + len(corrupt_zips))
    ]
    assert_rows_equal(
        build_upload_report(
            make_uploads_df(spark, valid_zip, make_zip(), *corrupt_zips)
        ),
        expected,
    )


def test_random_corruption_does_not_fail_job(spark):
    rng, corrupt_zips = Random(2), []
    for method in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        valid_zip = make_zip(("자료/a", b"text " * 30), ("b", b""), method=method)
        for _ in range(500):
            content = bytearray(valid_zip)
            for _ in range(rng.randint(1, 3)):
                content[rng.randrange(len(content))] = rng.choice([0, 255, 1, 8, 128])
            corrupt_zips.append(bytes(content))
    status_counts = Counter(
        row.status
        for row in build_upload_report(make_uploads_df(spark, *corrupt_zips)).collect()
    )
    assert (
        status_counts.total() == len(corrupt_zips)
        and status_counts["failed"] > len(corrupt_zips) / 2
    )


def test_filename_decoding_overwrites_and_quarantine(spark, tmp_path):
    euc_kr_zip = make_zip(("XXXX.txt", b"old style")).replace(
        b"XXXX", "자료".encode("euc-kr")
    )
    names = ["a", "a", "A", "a..b", "dir/", "../up", "/root", "x/../y", "x/.."]
    store = ArchiveStore(spark, str(tmp_path))
    numbered_zip = make_zip(
        *((name, b"%d" % index) for index, name in enumerate(names))
    )
    store.unpack(make_uploads_df(spark, euc_kr_zip, numbered_zip, None))
    older_upload = (9, relative_time(days=-1), "in/box", make_zip(("a", b"older")))
    store.unpack(make_df(spark, "zip_uploads", [older_upload]))
    assert_rows_equal(
        store.with_content(store.files("content_id")).drop("dst_path"),
        [("자료.txt", b"old style"), ("a", b"1"), ("A", b"2"), ("a..b", b"3")],
    )
    assert_rows_equal(
        store.quarantine().select("upload_id", "entry_path", "kind"),
        [(2, None, "failed"), *((1, name, "unsafe") for name in names[5:])],
    )


def test_renamed_duplicates_do_not_collide_with_uploaded_names(spark, tmp_path):
    names = [
        "d.x/a.txt",
        "d.x/a~2.txt",
        "d.x/a~~2.txt",
        "d.x/a",
        "d.x/a~",
        ".rc",
        "d.x/a~.txt",
    ] * 3
    store = ArchiveStore(spark, str(tmp_path))
    archive = make_zip(*((name, b"%d" % index) for index, name in enumerate(names)))
    for _ in range(2):
        store.unpack(make_uploads_df(spark, archive))
    content_by_path = dict(
        collect_sorted_rows(
            store.with_content(store.keep_duplicates()).select("stored_path", "content")
        )
    )
    assert len(content_by_path) == len(names)
    assert (
        content_by_path["d.x/a.txt"],
        content_by_path["d.x/a~~~2.txt"],
        content_by_path[".rc~~~3"],
    ) == (b"0", b"7", b"19")


def test_export_rejects_path_traversal_and_invalid_paths(spark, tmp_path):
    valid_files = [("/box", "자료 100%/./a.gz", b"1"), ("box", "b", b"")]
    expected_errors = {
        ("../box", "a"): "unsafe",
        ("box", "..\\a"): "unsafe",
        ("box", "nul\0"): "unsafe",
        ("box", "자료 100%"): "EISDIR",
        ("box", "b/c/d"): "ENOTDIR",
        ("box", "n" * 300): "ENAMETOOLONG",
    }
    files = valid_files + [(*path, b"x") for path in expected_errors]
    files_df = make_df(
        spark, "dst_path string, entry_path string, content binary", files
    ).coalesce(1)
    rejected_df = export_files(
        ArchiveContents.of_small_files(files_df), str(tmp_path / "out")
    )
    assert_rows_equal(
        rejected_df, [(*path, error) for path, error in expected_errors.items()]
    )
    exported = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert exported == {
        tmp_path / "out/box/자료 100%/a.gz": b"1",
        tmp_path / "out/box/b": b"",
    }


def test_folder_split_across_tasks_is_packed_into_one_valid_zip(
    spark, tmp_path, many_partitions
):
    rng = Random(1)
    files = [
        ("up/큰", f"자료/{n}", rng.randbytes(rng.randrange(300))) for n in range(300)
    ]
    files += [
        (f"{parent}/f{n}", "empty", b"") for parent in ("a", "../..") for n in range(40)
    ]
    files_df = make_df(
        spark, "dst_path string, entry_path string, content binary", files
    )
    output_dir = tmp_path / "packed 100%"
    packed_df = pack_folders(
        ArchiveContents.of_small_files(files_df), str(output_dir), part_bytes=5000
    )
    expected = [
        (folder, f"{folder.split('/')[-1]}/{name}", data)
        for folder, name, data in files
    ]
    assert packed_df.filter("dst_path = 'up/큰'").first().parts > 10
    assert_rows_equal(
        list_archive_entries(packed_df),
        [(*row[:2], len(row[2]), sha256_hex(row[2])) for row in expected],
    )
    actual = []
    for folder, path in packed_df.select("dst_path", "archive").collect():
        with zipfile.ZipFile(output_dir / Path(path).name) as archive:
            actual += [
                (folder, name, archive.read(name)) for name in archive.namelist()
            ]
            java_zip = spark._jvm.java.util.zip.ZipFile(archive.filename)
            assert java_zip.size() == len(archive.namelist())
            java_zip.close()
    assert sorted(actual) == sorted(expected)
    assert len(list(tmp_path.rglob("*"))) == 1 + 81
    with pytest.raises(FileExistsError):
        pack_folders(ArchiveContents.of_small_files(files_df), str(output_dir))


def test_multi_chunk_file_round_trips_through_unpack_export_and_pack(spark, tmp_path):
    new_content = Random(3).randbytes(50_001)
    old_content = Random(4).randbytes(60_000)
    valid_zip = make_zip(
        ("large", new_content), ("small", b"x"), method=zipfile.ZIP_DEFLATED
    )
    # Intentionally corrupt the second entry so the failure occurs after the first one's chunks are stored.
    corrupt_zip = make_zip(("large", old_content), ("late", b"second")).replace(
        b"second", b"secomd"
    )
    store = ArchiveStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        store.unpack(
            make_uploads_df(
                spark, make_zip(("large", old_content)), valid_zip, corrupt_zip
            ),
            chunk_bytes=1000,
        )
    assert store.contents().chunks.selectExpr("max(length(content))").first() == (1000,)
    expected = [
        ("large", len(new_content), sha256_hex(new_content)),
        ("small", 1, sha256_hex(b"x")),
    ]
    assert_rows_equal(store.files("size_bytes", "sha256").drop("dst_path"), expected)
    assert export_files(store.contents(), str(tmp_path / "tree")).isEmpty()
    assert (tmp_path / "tree/in/box/large").read_bytes() == new_content
    entries_df = list_archive_entries(
        pack_folders(store.contents(), str(tmp_path / "packed"), part_bytes=9000)
    )
    assert_rows_equal(
        entries_df,
        [("in/box", f"box/{name}", *metadata) for name, *metadata in expected],
    )


def test_report_includes_entry_exceeding_row_size_limit(spark):
    buffer, megabyte = io.BytesIO(), bytes(1 << 20)
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.writestr("small.txt", "x")
        with archive.open("large", "w", force_zip64=True) as stream:
            stream.writelines([megabyte] * 2049)
    report_df = build_upload_report(make_uploads_df(spark, buffer.getvalue()))
    assert_rows_equal(report_df, [(0, "success", 2, 0, 0, (2049 << 20) + 1)])


def test_listing_raises_on_corrupt_central_directory(spark, tmp_path):
    files_df = make_df(
        spark,
        "dst_path string, entry_path string, content binary",
        [("box", "a", b"1")],
    )
    packed_df = pack_folders(
        ArchiveContents.of_small_files(files_df), str(tmp_path / "packed")
    )
    (archive,) = (tmp_path / "packed").iterdir()
    archive.write_bytes(archive.read_bytes().replace(b"PK\1\2", b"PK\0\0"))
    with pytest.raises(Exception, match="BadZipFile"):
        list_archive_entries(packed_df).collect()
