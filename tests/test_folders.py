"""Tests for on-disk folders with file names that Spark's built-in readers mishandle. All files are synthetic."""

import csv
import json
from decimal import Decimal

import pytest

from postlens.cli import main
from postlens.operators.merging import aggregate_patches
from postlens.plans.keyed_import import import_keyed_files
from postlens.sources.stores import MasterStore, PageArchive, RecordStore
from postlens.streaming.records import FolderWatch
from tests.compare import collect_column

NAMES = ["a:b", "x_urn:post:1?q=%20", "_p=1", ".h", "empty", "plain"]
EDGE_CASE_VALUES = [
    "1e400",
    "0.1234567890123456789012345678901234567890123",
    '{"z": 1, "a": [ ]}',
]
EDGE_CASE_RECORD = """{
  "url": "https://x/p", "likes": "12", "author": {"name": "Ann"}, "title": "old", "title": "é\\n",
  "notes": {"kept": [null, 12345678901234567890123456789012345678901234567890]},
  "raw_jsonld": [%s]
}""" % ", ".join(EDGE_CASE_VALUES)


def parse_json_with_decimals(text):
    return json.loads(text, parse_float=Decimal)


def get_file_mtimes(*directories):
    return {
        file: file.stat().st_mtime_ns
        for directory in directories
        for file in directory.rglob("*")
    }


@pytest.fixture
def saved(tmp_path):
    input_dir = tmp_path / "saved"
    (input_dir / "sub.html").mkdir(parents=True)
    (input_dir / "sub.html" / "nested.html").write_text("<title>nested</title>")
    for name in NAMES:
        (input_dir / f"{name}.html").write_text(
            "" if name == "empty" else f"<title>{name}</title>"
        )
        (input_dir / f"{name}.json").write_text(
            "" if name == "empty" else json.dumps({"title": f"filed {name}"})
        )
    return input_dir


def test_folder_watch_processes_each_file_once(spark, saved, tmp_path):
    def run_watch():
        result_df = FolderWatch(spark, f"{tmp_path}/job").catch_up_with_folder(
            str(saved)
        )
        return dict(result_df.select("source_file", "files_seen").collect())

    assert run_watch() == run_watch() == {f"{name}.html": 1 for name in NAMES}
    (saved / "_late:r.html").write_text("")
    assert run_watch() == {f"{name}.html": 1 for name in [*NAMES, "_late:r"]}


def test_import_stores_files_by_key_and_is_idempotent(spark, saved, tmp_path):
    (saved / "Page.html").write_bytes(b"<title>parsed</title>\r\n")
    (saved / "page.json").write_text(
        '{"title": "", "likes": 3, "raw_jsonld": [{"a": 1}]}'
    )
    archive = PageArchive(spark, f"{tmp_path}/archive")
    store = RecordStore(spark, f"{tmp_path}/records")
    expected = {
        (name, "both", None if name == "empty" else f"filed {name}") for name in NAMES
    }
    expected |= {("Page", "page", "parsed"), ("page", "record", "")}
    for _ in range(2):
        imported_df = import_keyed_files(str(saved), str(saved), archive, store)
        assert sorted(
            imported_df.select("record_key", "origin", "title").collect()
        ) == sorted(expected)
    assert collect_column(archive.get("Page"), "html") == ["<title>parsed</title>\r\n"]
    assert store.get("page").select("likes", "raw_jsonld").collect() == [
        (3, ['{"a": 1}'])
    ]


def test_imported_record_round_trips_and_reimport_writes_nothing(
    spark, tmp_path, capsys
):
    input_dir = tmp_path / "saved"
    stores_dir = tmp_path / "stores"
    input_dir.mkdir()
    (input_dir / "awkward.json").write_text(EDGE_CASE_RECORD, encoding="utf-8")
    (input_dir / "faulty.html").write_bytes(b"<title>a\xffb</title>")
    command = [
        "import",
        "--pages",
        str(input_dir),
        "--records",
        str(input_dir),
        "--output",
        str(stores_dir),
    ]
    main(command)
    initial_mtimes = get_file_mtimes(input_dir, stores_dir)
    main(command)
    assert get_file_mtimes(input_dir, stores_dir) == initial_mtimes

    archive = PageArchive(spark, f"{stores_dir}/archive")
    store = RecordStore(spark, f"{stores_dir}/records")
    main(["show", "awkward", "--stores", str(stores_dir)])
    assert parse_json_with_decimals(
        capsys.readouterr().out.splitlines()[-1]
    ) == parse_json_with_decimals(EDGE_CASE_RECORD)
    record_df = store.get("awkward").select(
        "title", "likes", "author", "raw_jsonld", "record_json"
    )
    assert record_df.collect() == [
        ("é\n", 12, None, EDGE_CASE_VALUES, EDGE_CASE_RECORD)
    ]
    assert collect_column(archive.get("faulty"), "html") == ["<title>ab</title>"]
    assert (
        json.loads(store.json_of("faulty"))["title"] == "ab"
        and store.json_of("absent") is None
    )


def test_stores_compress_imported_files(spark, tmp_path):
    def get_total_bytes(subdir, pattern):
        return sum(file.stat().st_size for file in (tmp_path / subdir).rglob(pattern))

    input_dir = tmp_path / "saved"
    input_dir.mkdir()
    comments = [{"@type": "Comment", "text": f"comment {i}"} for i in range(4_000)]
    text = json.dumps({"raw_jsonld": [{"comment": comments}]}, indent=2)
    for name in ("a.html", "a.json"):
        (input_dir / name).write_text(text)
    archive = PageArchive(spark, f"{tmp_path}/archive")
    store = RecordStore(spark, f"{tmp_path}/records")
    assert collect_column(
        import_keyed_files(str(input_dir), str(input_dir), archive, store),
        "record_json",
    ) == [text]
    assert collect_column(archive.read(), "html") == [text]
    assert (
        get_total_bytes("records", "part-*") < len(text) / 5
        and get_total_bytes("archive", "part-*") < len(text) / 20
    )
