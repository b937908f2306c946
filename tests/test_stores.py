"""Tests for versioned tables, keyed stores, CSV and filesystem I/O. All files, valid or corrupt, are synthetic."""

import csv
import json
import os
import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from postlens.filesystem import Location
from postlens.operators.logs import has_page_body
from postlens.plans.store_cleanup import CleanupResult, clean_store
from postlens.queries.exports import master_sheet_round_trip
from postlens.schemas import LOGGED_POST_SCHEMA, MASTER_SCHEMA
from postlens.scratch import materialize, scratch_scope, get_checkpoint_dir
from postlens.sources import keyed
from postlens.sources.sheets import load_master, load_csv, write_master_csv
from postlens.sources.stores import CombinedJson, MasterStore, PageArchive, RecordStore
from postlens.sources.tables import read_table
from postlens.sources.versions import FOLD_PARTS, Version, VersionedTable, publish_table
from tests.brute_force.expected import ExpectedResults, group_rows
from tests.compare import (
    assert_same_rows,
    collect_column,
    get_formatted_plan,
    collect_rows,
    run_reference_sql,
)


def read_json_lines(folder):
    return [
        line
        for file in sorted(Path(folder).rglob("part-*.json"))
        for line in file.read_text().split("\n")
        if line
    ]


def nullify_empty_strings(rows):
    return [
        {name: None if row.get(name) == "" else row.get(name) for name in MASTER_SCHEMA}
        for row in rows
    ]


def test_draft_is_invisible_until_published(spark, tmp_path):
    output = publish_table(spark.range(2), str(tmp_path / "odd [name]"))
    draft = output.draft(spark.range(5), output.current())
    assert output.read().count() == 2
    output.publish(draft)
    assert [output.read(version).count() for version in output.history()] == [2, 5]


def test_current_returns_latest_version(spark, tmp_path):
    output = VersionedTable(spark, str(tmp_path))
    for number in range(12):
        assert output.current().number == number
        output.publish(Version(number + 1))
    assert [version.number for version in output.history(after=10)] == [11, 12]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    output = publish_table(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="halfway"):
        output.replace(
            spark.range(100).where(F.isnull(F.assert_true(F.col("id") < 50, "halfway")))
        )
    assert output.read().count() == 2


def test_stale_draft_cannot_overwrite_newer_version(spark, tmp_path):
    output = publish_table(spark.range(2), str(tmp_path))
    stale_draft = output.draft(spark.range(5), output.current())
    output.replace(spark.range(3))
    with pytest.raises(FileExistsError):
        output.publish(stale_draft)
    assert output.read().count() == 3


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    def try_create(attempt):
        with suppress(FileExistsError):
            Location(spark, f"{tmp_path}/{attempt // 8}").create(str(attempt))
            return str(attempt)

    with ThreadPoolExecutor(8) as pool:
        winners = sorted(filter(None, pool.map(try_create, range(160))))
    assert len(winners) == 20 and winners == sorted(
        file.read_text() for file in tmp_path.iterdir()
    )


def test_concurrent_appends_and_puts_all_commit(spark, tmp_path):
    def append(row_id):
        VersionedTable(spark, f"{tmp_path}/log").append(
            spark.range(row_id, row_id + 1, numPartitions=1)
        )

    def put(row_id):
        make_keyed_table(spark, tmp_path / "store").put(
            make_random_rows(spark, row_id, row_id + 1)
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append, range(12)))
        list(pool.map(put, range(4)))
    assert sorted(
        collect_column(VersionedTable(spark, f"{tmp_path}/log").read(), "id")
    ) == list(range(12))
    assert sorted(
        collect_column(make_keyed_table(spark, tmp_path / "store").read(), "id")
    ) == list(range(4))


def make_random_rows(spark, start, stop, revision=0):
    payload = F.sha2(F.col("id").cast("string"), 512)
    return spark.range(start, stop, numPartitions=1).withColumns(
        {"turn": F.lit(revision), "noise": payload}
    )


def make_keyed_table(spark, path, **options):
    return keyed.KeyedTable(
        spark,
        str(path),
        {"id": "bigint", "turn": "int", "noise": "string"},
        ["id"],
        **options,
    )


def test_small_puts_are_compacted_without_rewriting_large_part(spark, tmp_path):
    store = make_keyed_table(spark, tmp_path)
    store.put(make_random_rows(spark, 0, 5_000))
    for revision in range(1, 41):
        store.put(make_random_rows(spark, revision, 42, revision))
    history = store.versions.history()
    assert {version.parts[0] for version in history} == set(history[0].parts)
    assert max(len(version.parts) for version in history) <= FOLD_PARTS + 1
    revisions = dict(store.read().select("id", "turn").collect())
    assert revisions == {key: min(key, 40) if key < 42 else 0 for key in range(5_000)}
    assert [collect_column(store.get(key), "turn") for key in (1, 41, 99, -1)] == [
        [1],
        [40],
        [0],
        [],
    ]


def test_shard_count_scales_with_data_and_point_lookup_reads_one_shard(spark, tmp_path):
    shard_counts = []
    for size in (100, 20_000):
        store = make_keyed_table(spark, tmp_path / str(size))
        store.put(make_random_rows(spark, 0, size))
        shard_counts.append(len(store.read().inputFiles()))
        for key in (0, 57, 99):
            assert (
                collect_column(store.get(key), "id") == [key]
                and len(store.get(key).inputFiles()) == 1
            )
    assert shard_counts == [1, 8]


def test_shards_split_at_target_size_and_batch_lookup_prunes_shards(spark, tmp_path):
    store = make_keyed_table(spark, tmp_path, shard_bytes=50_000)
    sizes = (200, 5_000, 40_000)
    for revision, size in enumerate(reversed(sizes)):
        store.put(make_random_rows(spark, 0, size, revision))
    parts = store.versions.current().parts
    assert sorted(folder.name for folder in tmp_path.glob("v*")) == parts
    assert [len(list((tmp_path / part).iterdir())) for part in parts] == [128, 16, 1]
    assert (
        max(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 1.25 * store.shard_bytes
    )

    keys = [-1, 7, 199, 200, 4_999, 5_000, 12_345, 23_456, 39_999, None]
    matched_df = store.read_for(
        spark.createDataFrame([(key,) for key in keys * 2], "id int")
    )
    expected_revisions = {
        key: sum(key < size for size in sizes) - 1 for key in keys[1:-1]
    }
    assert sorted(matched_df.select("id", "turn").collect()) == list(
        expected_revisions.items()
    )
    assert all(
        sum(part in file for file in matched_df.inputFiles()) <= len(keys)
        for part in parts
    )
    assert (
        collect_column(store.get(4_999), "turn") == [1]
        and len(store.get(4_999).inputFiles()) == 3
    )
    assert store.read().count() == 40_000


def test_put_changed_writes_only_new_or_updated_rows(spark, tmp_path):
    store = make_keyed_table(spark, tmp_path, order=["turn"])
    for df in (
        make_random_rows(spark, 0, 100, 1),
        make_random_rows(spark, 0, 100, 1),
        make_random_rows(spark, 0, 50, 0),
    ):
        store.put_changed(df)
    assert store.versions.current().number == 1
    edited_df = make_random_rows(spark, 0, 1, 1).withColumn("noise", F.lit("edited"))
    store.put_changed(
        edited_df.union(make_random_rows(spark, 1, 2, 2)).union(
            make_random_rows(spark, 2, 101, 1)
        )
    )
    assert sorted(collect_column(store.versions.read_parts()[-1], "id")) == [0, 1, 100]


def test_cleaned_store_returns_same_rows_without_removable_folders(spark, tmp_path):
    def get_disk_usage(name):
        return sum(
            file.stat().st_size
            for file in (tmp_path / name).rglob("[!.]*")
            if file.is_file()
        )

    store = make_keyed_table(spark, tmp_path / "store")
    for revision in range(3):
        store.put(make_random_rows(spark, revision, 500, revision))
    rows_before = collect_rows(store.read())
    bytes_before = get_disk_usage("store")
    dry_run = clean_store(store, list_only=True)
    assert (
        store.versions.current().number == 3
        and dry_run.bytes_before == dry_run.bytes_after == bytes_before
    )
    cleanup = clean_store(store)
    assert cleanup == CleanupResult(
        bytes_before,
        get_disk_usage("store"),
        dry_run.reclaimable_bytes,
        dry_run.removable,
    )
    assert len(cleanup.removable) == 3

    ignore_removable = shutil.ignore_patterns(
        *(Path(folder).name for folder in cleanup.removable)
    )
    cleaned_store = make_keyed_table(
        spark,
        shutil.copytree(tmp_path / "store", tmp_path / "lean", ignore=ignore_removable),
    )
    assert_same_rows(cleaned_store.read(), rows_before)
    assert (
        get_disk_usage("lean")
        == cleanup.bytes_after - cleanup.reclaimable_bytes
        < bytes_before / 2
    )
    assert clean_store(cleaned_store) == CleanupResult(
        get_disk_usage("lean"), get_disk_usage("lean"), 0, []
    )


@pytest.mark.parametrize("order", [(), ("turn",)])
def test_cleanup_shuffles_once_and_preserves_rows(
    cluster_like, tmp_path, monkeypatch, order
):
    store = make_keyed_table(cluster_like, tmp_path, order=order)
    for start, revision in enumerate((1, 0, 1)):
        df = make_random_rows(cluster_like, start, 10 - start % 2, revision)
        store.put(
            df.withColumns({"id": F.nullif("id", F.lit(5)), "noise": F.lit(start)})
        )
    rows_before = collect_rows(store.read())
    plans = []
    original_draft = store.versions.draft

    def spy_draft(df, *args):
        plans.append(get_formatted_plan(df))
        return original_draft(df, *args)

    monkeypatch.setattr(store.versions, "draft", spy_draft)
    clean_store(store)
    assert [plan.count(") Exchange") for plan in plans] == [1]
    assert_same_rows(store.read(), rows_before)


def test_archive_contents_are_independent_of_batching(spark, odd_dir, tmp_path):
    pages = read_table(spark, odd_dir, "page_fetches").where(has_page_body())
    archive = PageArchive(spark, str(tmp_path))
    for batch_id in (2, 0, 1, 2):
        archive.add(pages.where(F.col("fetch_id") % 3 == batch_id))
    expected = {
        row["record_key"]: row["html_sha256"]
        for row in run_reference_sql("archive_pages", odd_dir)
    }
    assert (
        dict(archive.read().select("record_key", F.sha2("html", 256)).collect())
        == expected
    )
    key = max(expected)
    assert archive.get(key).select(F.sha2("html", 256)).collect() == [(expected[key],)]


def test_record_store_upserts_newer_records_on_second_run(spark, odd_dir, tmp_path):
    records = read_table(spark, odd_dir, "post_records")
    store = RecordStore(spark, str(tmp_path))
    store.add(records.where("month(parsed_at) < 4"))
    store.add(records.where("month(parsed_at) >= 4"))
    expected = {
        row["record_key"]: row["record_id"]
        for row in run_reference_sql("write_post_records", odd_dir)
    }
    originals = {row["record_id"]: row for row in collect_rows(records)}
    stored = {row.pop("record_key"): row for row in collect_rows(store.read())}
    assert stored == {
        key: originals[record_id] | {"record_json": None}
        for key, record_id in expected.items()
    }
    lookup_df = store.get(min(expected))
    assert collect_column(lookup_df, "record_id") == [expected[min(expected)]]
    assert len(lookup_df.inputFiles()) <= len(store.versions.current().parts)


def test_reexporting_run_overwrites_only_that_run(spark, table, tmp_path):
    def make_records(*id_pairs):
        common_fields = {"title": "é 🎉", "parsed_at": datetime(2025, 1, 1)}
        return table(
            "post_records",
            (
                {"batch_id": batch_id, "record_id": record_id} | common_fields
                for batch_id, record_id in id_pairs
            ),
        )

    export = CombinedJson(spark, str(tmp_path))
    export.add(make_records((1, 12), (1, 11), (1, 13), (2, 21)))
    export.add(make_records((1, 15), (1, 14)))
    assert export.get(1).select("seq", "record_id").collect() == [(1, 14), (2, 15)]
    assert export.get(2).select("seq", "record_id").collect() == [(1, 21)]
    lines = read_json_lines(tmp_path)
    assert lines and all(
        "é 🎉" in line and json.loads(line).keys() == {"seq", *LOGGED_POST_SCHEMA}
        for line in lines
    )


def test_exported_files_are_in_processing_order(cluster_like, odd_dir, tmp_path):
    CombinedJson(cluster_like, str(tmp_path)).add(
        read_table(cluster_like, odd_dir, "post_records")
    )
    runs = group_rows(map(json.loads, read_json_lines(tmp_path)), "batch_id").values()
    assert runs and all(
        [record["seq"] for record in run] == list(range(1, len(run) + 1))
        for run in runs
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_master_round_trips_through_csv(cluster_like, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        master_sheet_round_trip(cluster_like, data_dir),
        nullify_empty_strings(ExpectedResults(data_dir).master()),
    )


def test_special_characters_round_trip_through_overwritten_csv(spark, table, tmp_path):
    rng = random.Random(6)
    tokens = [
        ",",
        '"',
        '""',
        "\\",
        "\r",
        "\n",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "\0",
        "\N{BYTE ORDER MARK}",
        "🎉",
        "null",
        "1",
    ]
    string_columns = [
        name for name, data_type in MASTER_SCHEMA.items() if data_type == "string"
    ]
    rows = [
        {"row_no": n, "likes": 2**63 - 1}
        | {
            name: "".join(rng.choices(tokens, k=rng.randrange(5)))
            for name in string_columns
        }
        for n in range(500)
    ]
    write_master_csv(table("post_master", [{"row_no": -1}]), str(tmp_path))
    write_master_csv(table("post_master", rows), str(tmp_path))
    assert_same_rows(load_csv(spark, str(tmp_path)), nullify_empty_strings(rows))


def test_loads_csv_exported_from_spreadsheet(spark, tmp_path):
    with open(tmp_path / "sheet.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(
            [
                ["url", "notes", "likes", "title"],
                ["b", "x", "7", 'two\n"lines"'],
                ["a", "", "", "007"],
            ]
        )
    expected = [
        {"row_no": 1, "url": "b", "likes": 7, "title": 'two\n"lines"'},
        {"row_no": 2, "url": "a", "title": "007"},
    ]
    csv_df = load_master(spark, str(tmp_path / "sheet.csv"))
    assert_same_rows(
        MasterStore(spark, str(tmp_path / "new"), csv_df).read().select(*MASTER_SCHEMA),
        nullify_empty_strings(expected),
    )


@pytest.mark.parametrize("name", ["missing.csv", "missing.parquet"])
def test_missing_master_loads_as_empty(spark, tmp_path, name):
    master = load_master(spark, str(tmp_path / name))
    assert dict(master.dtypes) == MASTER_SCHEMA and master.count() == 0


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("m.csv", b"PK\x03\x04\xff"),
        ("m.csv", b"url,likes\na,many\n"),
        ("m.csv", b"url,likes\na,1,2\n"),
        ("m.parquet", b"PAR1"),
    ],
)
def test_corrupt_master_raises_and_is_not_modified(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(Exception, match=name):
        load_master(spark, str(tmp_path / name)).collect()
    assert (tmp_path / name).read_bytes() == content


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "kept.txt").write_text("not ours")
    with scratch_scope(session):
        assert materialize(session.range(3)).count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert [file.name for file in tmp_path.rglob("*.*")] == ["kept.txt"]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
