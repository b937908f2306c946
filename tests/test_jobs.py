"""Tests for batch job outputs, crash recovery and reruns. All input is synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postlens.cli import main
from postlens.operators.merging import aggregate_patches
from postlens.plans import upkeep
from postlens.plans.campaigns import CampaignOutputs, Campaigns, run_campaigns
from postlens.plans.folder_ingest import FolderOutputs, ingest_folder
from postlens.plans.record_merge import (
    read_increment_log,
    merge_by_month,
    merge_records,
)
from postlens.plans.refresh import refresh_master
from postlens.plans.repair import repair_master
from postlens.schemas import MASTER_SCHEMA
from postlens.sources import versions
from postlens.sources.sheets import load_csv
from postlens.sources.stores import MasterStore
from postlens.sources.tables import read_table
from postlens.sources.versions import IdempotencyKey, VersionedTable
from tests.brute_force.expected import ExpectedResults, group_rows, pick, record_key
from tests.compare import (
    assert_same_rows,
    collect_column,
    collect_rows,
    run_reference_sql,
)
from tests.odd_tables import write_table


class SimulatedCrash(Exception):
    pass


class CrashingMasterStore(MasterStore):
    """A master store that simulates a crash after writing the given version but before publishing it."""

    def __init__(self, *args, at_version=1):
        super().__init__(*args)
        self.at_version = at_version

    def publish(self, staged_version):
        if staged_version.number == self.at_version:
            raise SimulatedCrash
        super().publish(staged_version)


@pytest.fixture
def place(spark, odd_dir, tmp_path):
    """Return constructor arguments for a MasterStore seeded with the edge-case master table."""
    return spark, f"{tmp_path}/master", read_table(spark, odd_dir, "post_master")


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: VersionedTable(spark, f"{tmp_path}/{name}").read()


def assert_master_in_order(master, expected):
    value_columns = list(MASTER_SCHEMA)[1:]
    actual_df = master.read().orderBy("row_no").select(*value_columns)
    assert collect_rows(actual_df) == [pick(row, *value_columns) for row in expected]


def test_campaign_outputs_are_correct_after_crash_and_rerun(
    spark, odd_dir, tmp_path, place, output
):
    campaigns = Campaigns.read(spark, odd_dir)
    outputs = CampaignOutputs(spark, str(tmp_path))
    expected = ExpectedResults(odd_dir)
    with pytest.raises(SimulatedCrash):
        run_campaigns(campaigns, outputs, CrashingMasterStore(*place))
    run_campaigns(campaigns, outputs, MasterStore(*place))

    assert_master_in_order(MasterStore(*place), expected.campaign_master_update())
    assert_same_rows(outputs.report.read(), expected.campaign_report())
    assert_same_rows(output("kpis"), expected.campaign_kpis())
    assert_same_rows(output("flags"), expected.empty_campaigns())
    assert output("failed_searches").count() == sum(
        row["queries_failed"] for row in expected.run_counts()
    )
    expected_skipped = {
        (row["campaign_id"], row["url"], row["outcome"])
        for row in expected.label_outcomes()
        if row["outcome"] != "kept"
    }
    assert set(map(tuple, output("skipped").collect())) == expected_skipped

    largest_campaign = max(expected.campaigns(), key=lambda run: len(run.kept))
    fields = ["fetched_url", "url", "description", "likes", "reposts", "images"]
    exported_df = outputs.records.get(largest_campaign.form["campaign_id"]).select(
        *fields
    )
    assert collect_rows(exported_df) == [
        pick(post, *fields) for post in largest_campaign.kept
    ]


def test_restarted_folder_ingest_does_not_duplicate_rows(spark, tmp_path):
    input_dir = tmp_path / "saved"
    store_args = (spark, f"{tmp_path}/master")
    input_dir.mkdir()
    for name in "ba":
        (input_dir / f"{name}.html").write_text(
            f'<link rel="canonical" href="https://x/p"><title>{name}</title>'
        )
    (input_dir / "_nameless.html").write_text("")
    outputs = FolderOutputs(spark, str(tmp_path))
    master = MasterStore(*store_args)

    with pytest.raises(SimulatedCrash):
        ingest_folder(
            spark,
            str(input_dir),
            outputs,
            CrashingMasterStore(*store_args),
            IdempotencyKey("monday"),
        )
    for _ in range(2):
        ingest_folder(spark, str(input_dir), outputs, master, IdempotencyKey("monday"))
    expected_rows = [(1, None, None), (2, "https://x/p", "b")]
    assert (
        sorted(master.read().select("row_no", "url", "title").collect())
        == expected_rows
    )
    assert collect_column(outputs.combined.read(), "source_file") == [
        "_nameless.html",
        "a.html",
        "b.html",
    ]
    titles = dict(outputs.records.read().select("record_key", "title").collect())
    assert titles == {"_nameless.html": None, "x_p": "b"}

    main(
        [
            "folder",
            "--files",
            str(input_dir),
            "--output",
            str(tmp_path),
            "--run-name",
            "tuesday",
        ]
    )
    assert sorted(master.read().select("row_no", "url", "title").collect()) == [
        *expected_rows,
        (3, None, None),
    ]


def test_folder_ingest_without_pages_writes_nothing(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("no page")
    main(
        [
            "folder",
            "--files",
            str(tmp_path),
            "--output",
            f"{tmp_path}/out",
            "--run-name",
            "any",
        ]
    )
    assert not (tmp_path / "out").exists()


def test_refresh_resumes_from_first_incomplete_job(spark, odd_dir, tmp_path, place):
    with pytest.raises(SimulatedCrash):
        refresh_master(
            spark,
            odd_dir,
            str(tmp_path),
            CrashingMasterStore(*place, at_version=2),
            "monday",
        )
    master = MasterStore(*place)
    assert_master_in_order(master, ExpectedResults(odd_dir).folder_ingest())
    for _ in range(2):
        refresh_master(spark, odd_dir, str(tmp_path), master, "monday")
    assert master.versions.current().number == 3
    assert_master_in_order(master, ExpectedResults(odd_dir).shared_master_refresh())


def test_monthly_merge_tolerates_crash_and_replayed_month(spark, odd_dir, place):
    records_df = read_table(spark, odd_dir, "post_records")
    master = MasterStore(*place)
    with pytest.raises(SimulatedCrash):
        merge_by_month(records_df, CrashingMasterStore(*place, at_version=2))
    assert master.versions.current().number == 1
    merge_by_month(records_df, master)
    merge_by_month(records_df.where("month(parsed_at) = 1"), master)
    assert_same_rows(
        read_increment_log(master), ExpectedResults(odd_dir).monthly_master_merge()
    )


def test_late_records_for_completed_month_merge_without_overwriting_newer_values(
    spark, odd_dir, place
):
    records_df = read_table(spark, odd_dir, "post_records")
    master = MasterStore(*place)
    is_late = (F.month("parsed_at") <= 3) & (F.col("record_id") % 2 == 0)
    merge_by_month(records_df.where(~is_late), master)
    base_version = master.versions.current().number
    for _ in range(2):
        merge_by_month(records_df.where(is_late | (F.month("parsed_at") == 1)), master)
        assert master.versions.current().number == base_version + 2
    original_row_no = F.when(
        F.col("row_no").isin(collect_column(place[2], "row_no")), F.col("row_no")
    )
    assert_same_rows(
        master.read().withColumn("row_no", original_row_no),
        run_reference_sql("upsert_master", odd_dir),
    )


@pytest.mark.parametrize(
    ("unordered", "urls"), [(False, [None, "a", None]), (True, [None, "a"])]
)
def test_only_ordered_merge_reinserts_record_with_null_url(
    spark, table, tmp_path, unordered, urls
):
    common_fields = {
        "writer": "folder",
        "parsed_at": datetime(2025, 1, 1),
        "images": [],
    }
    patches = aggregate_patches(
        table(
            "post_records",
            [
                common_fields | {"record_id": 1},
                common_fields | {"record_id": 2, "url": "a"},
            ],
        )
    )
    master = MasterStore(spark, str(tmp_path))
    for _ in range(2):
        master.merge(patches, unordered=unordered)
    assert collect_column(master.read().orderBy("row_no"), "url") == urls


def test_repair_fills_only_missing_values_and_is_idempotent(
    spark, table, tmp_path, output
):
    url = "https://social.example/posts/a"
    master_rows = [
        {"row_no": 1, "url": url, "author": "Ann"},
        {"row_no": 2, "url": url},
        {"row_no": 3, "url": "x"},
    ]
    records = [
        {"title": "First", "likes": 5},
        {"title": "Second", "likes": 0},
        {"title": "", "content": "now"},
    ]
    records += [{"url": "x", "title": "No post"}, {"url": "x"}]
    common_fields = {
        "url": url,
        "writer": "keyword",
        "parsed_at": datetime(2025, 1, 1),
        "images": [],
    }
    write_table(
        tmp_path,
        "post_records",
        [common_fields | row | {"record_id": n} for n, row in enumerate(records)],
    )
    records_df = read_table(spark, str(tmp_path), "post_records")
    master = MasterStore(spark, f"{tmp_path}/master", table("post_master", master_rows))
    master.merge(aggregate_patches(records_df))

    restored_df = repair_master(master, records_df, f"{tmp_path}/restored").drop("url")
    assert sorted(restored_df.collect()) == [
        ("author", 1, "Ann", None),
        ("likes", 1, "5", 0),
        ("title", 1, "Second", 1),
    ]
    main(["repair", "--data", str(tmp_path), "--output", str(tmp_path)])
    assert_same_rows(output("restored").drop("url"), restored_df)
    assert master.versions.current().number == 2
    assert sorted(
        master.read().select("row_no", "title", "author", "content", "likes").collect()
    ) == [
        (1, "Second", "Ann", "now", 5),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]


def test_merge_adds_missing_columns_and_quarantines_unknown_writers(
    spark, table, tmp_path, output
):
    initial_df = table(
        "post_master",
        [{"row_no": 7, "url": "a", "likes": 5}, {"row_no": 9, "url": "a", "likes": 6}],
    )
    records = [
        {"writer": "keyword", "url": "z", "likes": 1},
        {"writer": "keyword", "url": "a", "likes": 2, "description": "kept"},
        {"writer": "folder", "url": "b"},
        {"writer": "campaign", "url": "a", "description": "not supplied"},
        {"writer": "keyword", "url": "z"},
        {"writer": "intern", "url": "a", "likes": 99},
    ]
    common_fields = {"parsed_at": datetime(2025, 1, 1), "images": [], "raw_jsonld": []}
    master = MasterStore(
        spark, f"{tmp_path}/master", initial_df.select("row_no", "url", "likes")
    )
    records_df = table(
        "post_records",
        (record | common_fields | {"record_id": n} for n, record in enumerate(records)),
    )
    merge_records(records_df, master, f"{tmp_path}/aside")
    assert sorted(
        master.read().select("row_no", "url", "likes", "description").collect()
    ) == [
        (7, "a", 0, "kept"),
        (9, "a", 6, None),
        (10, "z", None, None),
        (11, "b", None, None),
    ]
    assert collect_column(output("aside"), "writer") == ["intern"]


def test_incremental_merges_write_only_changed_rows_until_compaction(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "FOLD_PARTS", 4)
    master = MasterStore(spark, str(tmp_path))
    part_row_counts = []
    for batch_index, urls in enumerate(["abc", "bd", "", "a"]):
        common_fields = {
            "writer": "keyword",
            "parsed_at": datetime(2025, 1, 1),
            "images": [],
            "likes": batch_index,
        }
        records_df = table(
            "post_records",
            ({"record_id": ord(url), "url": url} | common_fields for url in urls),
        )
        master.merge(aggregate_patches(records_df), changes_only=True)
        part_row_counts.append(
            [part_df.count() for part_df in master.versions.read_parts()]
        )
    assert part_row_counts == [[3], [3, 2], [3, 2, 0], [4]]
    rows = master.read().select("row_no", "url", "likes").collect()
    assert sorted(rows) == [(1, "a", 3), (2, "b", 1), (3, "c", 0), (4, "d", 1)]


def test_merge_fails_on_corrupt_or_invalid_master_store(
    spark, odd_dir, tmp_path, place
):
    patches = aggregate_patches(read_table(spark, odd_dir, "post_records"))
    master = MasterStore(*place)
    master.merge(patches)
    for file in tmp_path.rglob("part-*.parquet"):
        file.write_bytes(b"damaged")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        master.merge(patches)
    assert master.versions.current().number == 1
    with pytest.raises(ValueError, match="not a master store"):
        MasterStore(spark, odd_dir).merge(patches)


def test_maintenance_jobs_account_for_every_row(spark, odd_dir, tmp_path, output):
    total_rows = len(ExpectedResults(odd_dir).master())
    for command in ("audit", "compact", "sheet"):
        main(
            [
                command,
                "--initial-master",
                f"{odd_dir}/post_master.parquet",
                "--output",
                str(tmp_path),
            ]
        )
    expected_flagged = {
        row["row_no"] for row in run_reference_sql("master_quality_audit", odd_dir)
    }
    assert sorted(collect_column(output("flagged"), "row_no")) == sorted(
        expected_flagged
    )
    assert output("sound").count() == total_rows - len(expected_flagged)
    merged_counts = dict(output("compacted").select("row_no", "merged_rows").collect())
    assert dict(output("row_map").groupBy("row_no").count().collect()) == merged_counts
    recompacted_df = upkeep.compact_master(output("compacted"), f"{tmp_path}/again")
    assert set(collect_column(recompacted_df, "merged_rows")) == {1}
    assert (
        load_csv(spark, f"{tmp_path}/sheet").count()
        == sum(merged_counts.values())
        == total_rows
    )


def test_load_records_reads_folder_and_quarantines_bad_records(
    odd_dir, tmp_path, output
):
    expected = ExpectedResults(odd_dir)
    file_contents = {
        file["file_name"]: file["json_text"]
        for file in expected.table("record_files", "file_name")
    }
    for name, text in file_contents.items():
        Path(tmp_path, name).write_text(text)
    main(["load-records", "--files", str(tmp_path), "--output", f"{tmp_path}/out"])
    rows_by_status = group_rows(
        expected.load_record_files(), lambda row: row.pop("status")
    )
    assert_same_rows(output("out/records"), rows_by_status["ok"])
    quarantined = collect_rows(output("out/quarantine"))
    assert len(quarantined) == len(rows_by_status["invalid"]) + len(
        rows_by_status["unreadable"]
    )
    assert all(
        row["reason"]
        and (row["pos"] or row["rejected_text"] == file_contents[row["file_name"]])
        for row in quarantined
    )


def test_jobs_accept_custom_site_and_cli_options(spark, tmp_path, output, capsys):
    url = "https://other.example/feed/update/1"
    timestamp = datetime(2025, 1, 1)
    response = {
        "query_text": 'site:other.example/feed/update "fair"',
        "body": f'{{"organic_results": [{{"link": "{url}"}}]}}',
    }
    shares_jsonld = '{"interactionStatistic": {"interactionType": "ShareAction", "userInteractionCount": 3}}'
    page = {
        "fetched_url": url,
        "html": f'<script type="application/ld+json">{shares_jsonld}</script>',
    }
    campaign = {"search_mode": "event", "keywords_text": "fair", "only_company": False}
    write_table(
        tmp_path,
        "search_responses",
        [response | {"response_id": 1, "requested_at": timestamp, "http_status": 200}],
    )
    write_table(
        tmp_path,
        "page_fetches",
        [page | {"fetch_id": 1, "fetched_at": timestamp, "http_status": 200}],
    )
    write_table(
        tmp_path,
        "campaigns",
        [campaign | {"campaign_id": 1, "submitted_at": timestamp}],
    )
    common_args = [
        "--data",
        str(tmp_path),
        "--site",
        "other.example",
        "--master",
        f"{tmp_path}/master",
    ]

    main(
        [
            "keywords",
            *common_args,
            "--output",
            f"{tmp_path}/keywords",
            "--keywords",
            "fair",
            "--top",
            "1",
            "--backfill",
        ]
    )
    main(
        [
            "campaigns",
            *common_args,
            "--output",
            f"{tmp_path}/campaigns",
            "--extraction",
            "reduced",
        ]
    )
    source_file = "html_temp/other.example_feed_update_1.html"
    assert output("master").select("url", "source_file", "reposts").collect() == [
        (url, source_file, 3)
    ]
    stdout = capsys.readouterr().out
    assert (
        "processed: 1, rows_added: 1, rows_updated: 0" in stdout
        and f"master: {tmp_path}/master" in stdout
    )
    assert (
        "rows_added: 0, rows_updated: 1, master_rows: 1" in stdout
        and "total_reposts: 3" in stdout
    )

    main(["show", "other.example_feed_update_1", "--stores", f"{tmp_path}/keywords"])
    archived_page, record = map(json.loads, capsys.readouterr().out.splitlines())
    assert (archived_page["html"], record["source_file"]) == (page["html"], source_file)
    main(
        [
            "downloads",
            "--stores",
            f"{tmp_path}/campaigns",
            "--campaign",
            "1",
            "--output",
            f"{tmp_path}/files",
        ]
    )
    assert sorted(file.name for file in (tmp_path / "files").iterdir()) == [
        "campaign-1.csv",
        "campaign-1.json",
    ]

    main(
        [
            "query",
            "extract_company_slugs",
            "--data",
            str(tmp_path),
            "--output",
            f"{tmp_path}/slugs",
        ]
    )
    assert collect_column(output("slugs"), "slug") == ["1"]
    main(["stream", "new-candidates", *common_args, "--output", f"{tmp_path}/stream"])
    assert collect_column(output("stream/fetch_queue"), "url") == [url]
