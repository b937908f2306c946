"""Streaming results must match the batch query regardless of micro-batch boundaries, input order and restarts."""

import json
import os
import random
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlens.cli import main
from postlens.sources.stores import MasterStore
from postlens.sources.tables import read_table, stream_table
from postlens.streaming.fetches import FetchHealth, ParseFetches, RetrySessions
from postlens.streaming.records import (
    CompanyKpis,
    EngagementAlerts,
    FolderWatch,
    MasterUpsert,
)
from postlens.streaming.searches import NewCandidates, SearchToFetch
from tests.compare import assert_same_rows, collect_column, expected_rows
from tests.odd_tables import write_table

NUM_MICRO_BATCHES = 3


@pytest.fixture
def deliver(cluster_like, odd_dir, tmp_path):
    """Feed the edge-case tables to a job in randomized micro-batches, restarting the job for each.

    The second micro-batch's checkpoint commit is deleted to simulate a crash right after
    publishing, which makes Spark replay that micro-batch.
    """

    def run_job(job_class, tables, *args):
        rows_by_table = {
            name: pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
            for name in tables
        }
        for rows in rows_by_table.values():
            random.Random(7).shuffle(rows)
        for batch_id in range(NUM_MICRO_BATCHES):
            for name, rows in rows_by_table.items():
                write_table(
                    tmp_path,
                    name,
                    rows[batch_id::NUM_MICRO_BATCHES],
                    f"{batch_id}.parquet",
                )
            job = job_class(cluster_like, f"{tmp_path}/job", *args)
            job.catch_up(
                *(stream_table(cluster_like, str(tmp_path), name) for name in tables)
            )
            if batch_id == 1:
                for name in ("1", ".1.crc"):
                    (tmp_path / "job" / "progress" / "commits" / name).unlink()
        return job

    return run_job


def assert_final_result_matches(query_name, result_df, data_dir):
    expected = expected_rows(query_name, data_dir)
    assert_same_rows(result_df.select(*expected[0]), expected)


@pytest.mark.parametrize(
    ("name", "job_class", "tables"),
    [
        ("stream_fetch_health", FetchHealth, ["page_fetches"]),
        ("stream_retry_sessions", RetrySessions, ["page_fetches"]),
        ("stream_folder_watch", FolderWatch, ["saved_files"]),
        ("stream_engagement_alerts", EngagementAlerts, ["post_records"]),
        ("stream_search_to_fetch", SearchToFetch, ["search_responses", "page_fetches"]),
    ],
)
def test_late_and_replayed_input_matches_batch_result(
    deliver, odd_dir, name, job_class, tables
):
    assert_final_result_matches(name, deliver(job_class, tables).result(), odd_dir)


def test_each_fetch_is_parsed_or_quarantined_once(deliver, odd_dir):
    job = deliver(ParseFetches, ["page_fetches"])
    assert_final_result_matches("stream_parse_fetches", job.result(), odd_dir)
    assert_final_result_matches("parse_posts", job.records(), odd_dir)
    assert set(collect_column(job.quarantine(), "outcome")) == {
        "no_answer",
        "no_body",
        "http_error",
    }


def test_each_url_is_queued_once(deliver, odd_dir):
    job = deliver(NewCandidates, ["search_responses"])
    assert_final_result_matches("stream_new_candidates", job.result(), odd_dir)
    assert sorted(collect_column(job.fetch_queue(), "url")) == sorted(
        collect_column(job.result(), "url")
    )
    assert job.fetch_queue(after_delivery=NUM_MICRO_BATCHES).count() == 0


def test_newer_records_retract_older_values_from_kpis(deliver, cluster_like, odd_dir):
    job = deliver(
        CompanyKpis,
        ["post_records"],
        read_table(cluster_like, odd_dir, "tracked_companies"),
    )
    assert_final_result_matches("stream_company_kpis", job.result(), odd_dir)
    assert len(job.tiles.history()) == NUM_MICRO_BATCHES + 1


def test_streaming_master_upsert_matches_batch_upsert(
    deliver, cluster_like, odd_dir, tmp_path
):
    initial_df = read_table(cluster_like, odd_dir, "post_master")
    master = MasterStore(cluster_like, f"{tmp_path}/master", initial_df)
    merged_df = deliver(MasterUpsert, ["post_records"], master).result()
    stream_id = json.loads((tmp_path / "job" / "progress" / "metadata").read_text())[
        "id"
    ]
    assert master.versions.current().number == NUM_MICRO_BATCHES
    assert master.versions.current().finished == {
        f"stream/{stream_id}": NUM_MICRO_BATCHES - 1
    }
    latest_version = master.versions.current()
    assert (
        master.versions.read_parts()[-1].count()
        == latest_version.notes["rows_added"] + latest_version.notes["rows_updated"]
    )
    original_row_no = F.when(
        F.col("row_no").isin(collect_column(initial_df, "row_no")), F.col("row_no")
    )
    assert_final_result_matches(
        "upsert_master", merged_df.withColumn("row_no", original_row_no), odd_dir
    )


def test_micro_batches_without_usable_rows_produce_no_output(spark, tmp_path):
    event_time = datetime(2025, 1, 1)
    job = SearchToFetch(spark, f"{tmp_path}/job")
    for batch_id in range(2):
        failed_search = {
            "response_id": batch_id,
            "query_text": "q",
            "requested_at": event_time,
        }
        failed_fetch = {
            "fetch_id": batch_id,
            "fetched_url": "u",
            "fetched_at": event_time,
        }
        tables = {"search_responses": failed_search, "page_fetches": failed_fetch}
        for name, row in tables.items():
            write_table(tmp_path, name, [row], f"{batch_id}.parquet")
        assert (
            job.catch_up(
                *(stream_table(spark, str(tmp_path), name) for name in tables)
            ).count()
            == 0
        )


def test_late_arriving_older_file_is_counted_but_does_not_overwrite_record(
    spark, tmp_path
):
    input_dir = tmp_path / "saved"
    (input_dir / "sub").mkdir(parents=True)
    (input_dir / "sub" / "ignored.html").write_text("<title>ignored</title>")
    for name, age_days in [("new", 10), ("old", 1_000)]:
        (input_dir / f"{name}.html").write_text(
            f'<link rel="canonical" href="p"><title>{name}</title>'
        )
        os.utime(input_dir / f"{name}.html", (0, time.time() - age_days * 86_400))
        main(["watch", "--files", str(input_dir), "--output", f"{tmp_path}/job"])
    records = FolderWatch(spark, f"{tmp_path}/job").result()
    assert records.select("record_key", "title", "files_seen").collect() == [
        ("p", "new", 2)
    ]
