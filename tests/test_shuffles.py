"""Check which data the jobs shuffle by inspecting the query plan of every write."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from postlens.operators.merging import aggregate_patches
from postlens.operators.page_profiles import profile_jsonld_fields
from postlens.plans.campaigns import Campaigns
from postlens.plans.keyed_import import import_keyed_files
from postlens.sources import stores
from postlens.sources.formats import FileFormat
from postlens.sources.tables import read_table
from tests.compare import get_formatted_plan
from tests.odd_tables import write_table


@pytest.fixture
def plans(monkeypatch):
    """Capture the query plan of every table written during the test."""
    captured_plans = []
    original_write = FileFormat.write

    def spy_write(file_format, df, *args):
        captured_plans.append(get_formatted_plan(df))
        original_write(file_format, df, *args)

    monkeypatch.setattr(FileFormat, "write", spy_write)
    return captured_plans


def find_inputs_with_columns(plans, operator_pattern, column_pattern):
    """Return the input column lists of matching plan operators that include a matching column."""
    inputs = re.findall(
        rf"\) (?:{operator_pattern})\nInput \[\d+\]: \[(.*)\]", "\n".join(plans)
    )
    return [
        columns for columns in inputs if re.search(rf"\b({column_pattern})#", columns)
    ]


def assert_only_the_archive_shuffles_pages(plans):
    """Assert that only the archive shuffles pages, once, in an aggregate so hot URLs are reduced map-side."""
    (archive_plan,) = (
        plan
        for plan in plans
        if find_inputs_with_columns([plan], "CollectMetrics", "html")
    )
    assert len(find_inputs_with_columns([archive_plan], "Exchange", r"\w+")) == 1
    assert not find_inputs_with_columns(
        set(plans) - {archive_plan}, "Exchange", "html|file_bytes"
    )


@pytest.mark.parametrize("horizon", [None, timedelta(days=1)])
def test_campaigns_do_not_sort_or_shuffle_pages_or_response_bodies(
    cluster_like, odd_dir, plans, horizon
):
    tables = (
        read_table(cluster_like, odd_dir, name)
        for name in ("campaigns", "search_responses", "page_fetches")
    )
    plans.append(get_formatted_plan(Campaigns(*tables, horizon=horizon).kpis()))
    assert find_inputs_with_columns(
        plans, "Filter", "html"
    ) and not find_inputs_with_columns(plans, "Sort|Exchange", "html|body")


def test_import_shuffles_pages_only_once_for_archive(cluster_like, plans, tmp_path):
    for name in ("a.html", "b.html", "b.json"):
        (tmp_path / name).write_text("{}")
    archive = stores.PageArchive(cluster_like, f"{tmp_path}/archive")
    import_keyed_files(
        str(tmp_path),
        str(tmp_path),
        archive,
        stores.RecordStore(cluster_like, f"{tmp_path}/records"),
    )
    assert_only_the_archive_shuffles_pages(plans)


def test_field_profiling_does_not_sort_or_shuffle_pages(cluster_like, plans, tmp_path):
    def make_fetch(day, block):
        html = f'<script type="application/ld+json">{block}</script>'
        return {
            "fetch_id": day,
            "fetched_at": datetime(2025, 1, day),
            "http_status": 200,
            "html": html,
        }

    duplicate = make_fetch(1, '{"a": [1, "x", 2]}')
    write_table(
        tmp_path,
        "page_fetches",
        [
            duplicate,
            make_fetch(2, '[{"a": [3]}, {"a": []}]'),
            duplicate,
            make_fetch(3, "7"),
        ],
    )
    profile_df = profile_jsonld_fields(
        read_table(cluster_like, str(tmp_path), "page_fetches")
    )
    plans.append(get_formatted_plan(profile_df))
    assert sorted(
        (*row[:4], row.first_seen.day, row.last_seen.day)
        for row in profile_df.collect()
    ) == [
        ("$.a", "array", 3, 2, 1, 2),
        ("$.a[]", "number", 3, 2, 1, 2),
        ("$.a[]", "string", 1, 1, 1, 1),
    ]
    assert find_inputs_with_columns(
        plans, "Generate", "found"
    ) and not find_inputs_with_columns(plans, "Sort|Exchange", "html|found|fetched_at")


def test_single_record_merge_processes_only_matching_row(
    cluster_like, tmp_path, monkeypatch
):
    initial_df = (
        cluster_like.range(5_000)
        .toDF("row_no")
        .withColumn("url", F.col("row_no").cast("string"))
    )
    master = stores.MasterStore(cluster_like, f"{tmp_path}/master", initial_df)
    input_row_counts = []
    original_apply_patches = stores.apply_patches

    def spy_apply_patches(df, *args):
        input_row_counts.append(df.count())
        return original_apply_patches(df, *args)

    monkeypatch.setattr(stores, "apply_patches", spy_apply_patches)
    for url in ("7", "8", "new"):
        record = {
            "url": url,
            "writer": "keyword",
            "title": "merged",
            "parsed_at": datetime(2025, 1, 1),
        }
        write_table(tmp_path / url, "post_records", [record])
        records = read_table(cluster_like, f"{tmp_path}/{url}", "post_records")
        master.merge(aggregate_patches(records), changes_only=True)
    assert input_row_counts == [5_000, 1, 0]
    merged_df = master.read().where("title = 'merged'").select("row_no", "url")
    assert sorted(merged_df.collect()) == [(7, "7"), (8, "8"), (5_000, "new")]
