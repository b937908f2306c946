"""Tests for a master table spanning many buckets, including concurrent merges. All rows are synthetic."""

import json
import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postlens.cli import main
from postlens.operators.merging import aggregate_patches
from postlens.plans.refresh import read_summaries, refresh_master
from postlens.plans.store_cleanup import clean_store
from postlens.sources import versions
from postlens.sources.stores import MasterStore
from postlens.sources.tables import read_table
from postlens.sources.versions import IdempotencyKey, VersionedTable
from tests.brute_force.expected import (
    MASTER_COLUMNS,
    ExpectedResults,
    upsert_records,
    pick,
)
from tests.compare import assert_same_rows, collect_rows

BUCKET_BYTES = 60_000
RECORD_IDS = count()


def make_initial_rows(spark, num_rows):
    """Build master rows where 1 in 100 duplicates the previous URL and 1 in 100 has a null URL."""
    url_id = F.col("row_no") - (F.col("row_no") % 100 == 1).cast("int")
    url = F.when(F.col("row_no") % 100 != 2, url_id.cast("string"))
    content = F.sha2(F.col("row_no").cast("string"), 512)
    return (
        spark.range(num_rows, numPartitions=2)
        .toDF("row_no")
        .withColumns({"url": url, "content": content})
    )


def make_records(urls, writer="keyword", **fields):
    defaults = {
        "writer": writer,
        "parsed_at": datetime(2025, 1, 1),
        "images": [],
        "raw_jsonld": [],
    }
    return [
        defaults | fields | {"record_id": next(RECORD_IDS), "url": url} for url in urls
    ]


def collect_master_rows(master):
    return [
        pick(row, *MASTER_COLUMNS[1:])
        for row in master.read().orderBy("row_no").toArrow().to_pylist()
    ]


def expected_after_merge(rows, records):
    return [pick(row, *MASTER_COLUMNS[1:]) for row in upsert_records(rows, records)]


@pytest.fixture
def patches(table):
    return lambda records: aggregate_patches(table("post_records", records))


@pytest.fixture
def filled(spark, tmp_path):
    def make_master(num_rows):
        master = MasterStore(spark, f"{tmp_path}/{num_rows}", bucket_bytes=BUCKET_BYTES)
        master.replace(make_initial_rows(spark, num_rows))
        return master

    return make_master


def test_small_merge_reads_and_writes_only_affected_buckets(
    filled, patches, monkeypatch
):
    scanned_parts = set()
    original_read = VersionedTable.read
    rewrite_ratios = []

    def spy_read(table, version):
        scanned_parts.update(version.parts)
        return original_read(table, version)

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    for num_rows in (5_000, 40_000):
        master = filled(num_rows)
        urls = ["0", "7", "8", "300", "4999", "new", "newer", "new", None, "9"]
        records = make_records(urls, likes=1)
        old_parts = master.versions.current().parts
        expected = expected_after_merge(collect_master_rows(master), records)
        scanned_parts.clear()
        master.merge(patches(records))
        new_version = master.versions.current()
        assert (
            scanned_parts == set(old_parts) - set(new_version.parts)
            and len(scanned_parts) <= 8
        )
        assert (new_version.notes["rows_added"], new_version.notes["rows_updated"]) == (
            3,
            6,
        )
        written_df = master.versions.read(
            versions.Version(parts=list(set(new_version.parts) - set(old_parts)))
        )
        rewrite_ratios.append(written_df.count() / num_rows)
        assert collect_master_rows(master) == expected
    assert rewrite_ratios[1] < rewrite_ratios[0] / 4 and rewrite_ratios[1] < 0.1


def test_hot_url_does_not_skew_buckets(spark, patches, tmp_path):
    skewed_url = F.when(F.col("row_no") % 3 == 1, "wall").otherwise(F.col("url"))
    master = MasterStore(
        spark,
        str(tmp_path),
        make_initial_rows(spark, 20_000).withColumn("url", skewed_url),
        BUCKET_BYTES,
    )
    expected = collect_master_rows(master)
    for likes in (1, 2):
        records = make_records(["wall"], likes=likes)
        old_parts = set(master.versions.current().parts)
        master.merge(patches(records))
        expected = expected_after_merge(expected, records)
    delta_version = versions.Version(
        parts=list(set(master.versions.current().parts) - old_parts)
    )
    assert (
        master.versions.read(delta_version).count() < 1_000
        and collect_master_rows(master) == expected
    )


def test_both_merge_modes_match_reference_across_bucket_splits(
    filled, patches, monkeypatch, tmp_path, capsys
):
    monkeypatch.setattr(versions, "FOLD_PARTS", 3)
    master, rng = filled(1_500), random.Random(1)
    expected = collect_master_rows(master)
    initial_bucket_count = len(master.versions.current().parts)
    batches = [
        (900, True),
        (2, False),
        (20, True),
        (20, True),
        (20, True),
        (2, False),
        (9_000, False),
        (0, False),
    ]
    for batch_id, (size, changes_only) in enumerate([*batches, (3, True), (3, False)]):
        urls = [
            rng.choice(
                [None, *[str(rng.randrange(20_000 if size > 20 else 2_000))] * 9]
            )
            for _ in range(size)
        ]
        records = make_records(
            urls, rng.choice(["keyword", "folder", "campaign"]), likes=batch_id
        )
        records = [record | {"content": rng.randbytes(64).hex()} for record in records]
        master.merge(patches(records), changes_only=changes_only)
        expected = expected_after_merge(expected, records)
        assert collect_master_rows(master) == expected and master.count() == len(
            expected
        )
    assert len(master.versions.current().parts) >= 4 * initial_bucket_count > 4

    main(["rows", master.versions.folder.path, "100", "absent"])
    assert [
        json.loads(line)["row_no"] for line in capsys.readouterr().out.splitlines()
    ] == [100]


def test_refresh_with_small_buckets_matches_reference_master_and_summaries(
    cluster_like, odd_dir, tmp_path
):
    initial_df = read_table(cluster_like, odd_dir, "post_master")
    master = MasterStore(
        cluster_like, f"{tmp_path}/master", initial_df, bucket_bytes=12_000
    )
    refresh_master(
        cluster_like, odd_dir, str(tmp_path), master, "monday", summarise=True
    )
    assert len(master.versions.current().parts) > 2
    assert collect_master_rows(master) == expected_after_merge(
        ExpectedResults(odd_dir).shared_master_refresh(), []
    )
    assert_same_rows(
        read_summaries(cluster_like, str(tmp_path)),
        ExpectedResults(odd_dir).run_summaries(),
    )


def test_superseded_buckets_are_removable_without_rewrite(
    spark, filled, patches, tmp_path
):
    master = filled(3_000)
    master.merge(patches(make_records(["7"])))
    cleanup = clean_store(master)
    assert cleanup.bytes_after == cleanup.bytes_before and len(cleanup.removable) == 1

    def ignore_removable(folder, names):
        return [name for name in names if str(Path(folder, name)) in cleanup.removable]

    cleaned_path = shutil.copytree(
        master.versions.folder.path, tmp_path / "lean", ignore=ignore_removable
    )
    assert collect_master_rows(
        MasterStore(spark, str(cleaned_path))
    ) == collect_master_rows(master)


def test_overlapping_merges_are_serializable_and_not_blocked_by_abandoned_draft(
    filled, patches
):
    master = filled(3_000)
    batches = [
        make_records(["7", "both", None], "folder", description="first"),
        make_records(["both", "7", "8"], "campaign"),
    ]
    expected = expected_after_merge(collect_master_rows(master), sum(batches, []))
    master.draft(patches(make_records(["7", "never published"])))
    drafts = [master.draft(patches(records)) for records in batches]
    published = [master.publish(draft) for draft in drafts]
    assert [
        (version.number, version.notes["rows_updated"]) for version in published
    ] == [(2, 1), (3, 3)]
    assert collect_master_rows(master) == expected


def test_concurrent_merges_lose_no_rows_and_respect_idempotency_key(
    spark, patches, tmp_path
):
    merge_args = [
        (patches(make_records(["shared", f"own {job_id}"])), None)
        for job_id in range(3)
    ]
    merge_args += [(patches(make_records([None])), IdempotencyKey("same"))] * 2
    with ThreadPoolExecutor(len(merge_args)) as pool:
        list(
            pool.map(
                lambda args: MasterStore(spark, str(tmp_path)).merge(*args), merge_args
            )
        )
    master = MasterStore(spark, str(tmp_path))
    rows = collect_rows(master.read())
    assert sorted(row["url"] or "" for row in rows) == [
        "",
        "own 0",
        "own 1",
        "own 2",
        "shared",
    ]
    assert sorted(row["row_no"] for row in rows) == [1, 2, 3, 4, 5]
    assert master.versions.current().number == len(list(tmp_path.glob("v*"))) == 4
