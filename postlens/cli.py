"""Command-line interface: ``python -m postlens <command> --help``."""

import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import queries
from postlens.operators.extraction import ExtractionMode
from postlens.operators.run_summary import RUN_COUNTS
from postlens.plans import upkeep
from postlens.plans.campaigns import CampaignOutputs, Campaigns, run_campaigns
from postlens.plans.downloads import write_downloads
from postlens.plans.folder_ingest import FolderOutputs, ingest_files
from postlens.plans.keyed_import import import_keyed_files
from postlens.plans.keyword_ingest import KeywordOutputs, ingest_keywords, single_run
from postlens.plans.live_reports import LiveReports
from postlens.plans.rebuild import RebuildOutputs, rebuild_master
from postlens.plans.record_merge import merge_by_month, merge_records
from postlens.plans.refresh import read_summaries, refresh_master
from postlens.plans.repair import repair_master
from postlens.plans.store_cleanup import clean_store
from postlens.scratch import materialize, scratch_scope
from postlens.session import get_session
from postlens.site import DEFAULT_SITE, Site
from postlens.sources.folders import PAGE_SUFFIX, Folder, read_record_folder
from postlens.sources.formats import JSON_LINES
from postlens.sources.parsed_pages import ParsedPages
from postlens.sources.sheets import load_master, write_master_csv
from postlens.sources.stores import MasterStore, PageArchive, RecordStore
from postlens.sources.tables import read_table, stream_table
from postlens.sources.versions import IdempotencyKey, VersionedTable, publish_table
from postlens.streaming.fetches import FetchHealth, ParseFetches, RetrySessions
from postlens.streaming.records import (
    CompanyKpis,
    EngagementAlerts,
    FolderWatch,
    MasterUpsert,
)
from postlens.streaming.searches import NewCandidates, SearchToFetch

STREAMS = {
    "parse-fetches": (ParseFetches, ["page_fetches"]),
    "fetch-health": (FetchHealth, ["page_fetches"]),
    "retry-sessions": (RetrySessions, ["page_fetches"]),
    "folder-watch": (FolderWatch, ["saved_files"]),
    "master-upsert": (MasterUpsert, ["post_records"]),
    "company-kpis": (CompanyKpis, ["post_records"]),
    "engagement-alerts": (EngagementAlerts, ["post_records"]),
    "new-candidates": (NewCandidates, ["search_responses"]),
    "search-to-fetch": (SearchToFetch, ["search_responses", "page_fetches"]),
}

STORES = {"master": MasterStore, "records": RecordStore, "archive": PageArchive}

OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder to write to"},
    "--files": {"required": True, "help": "a folder of files, or one file"},
    "--master": {"help": "folder of the master store (default: OUTPUT/master)"},
    "--initial-master": {
        "help": "Parquet table or CSV sheet that a new master store starts from"
    },
    "--site": {
        "type": Site,
        "default": DEFAULT_SITE,
        "help": f"the site's domain (default: {DEFAULT_SITE.domain})",
    },
    "--run-name": {
        "required": True,
        "help": "name of this run; use it again to resume after a stop",
    },
    "--extraction": {
        "type": ExtractionMode,
        "choices": list(ExtractionMode),
        "default": ExtractionMode.STANDARD,
    },
    "--keywords": {
        "nargs": "+",
        "help": "run these keywords instead of the table keyword_runs",
    },
    "--top": {"type": int, "help": "hits per keyword, with --keywords"},
    "--run-id": {
        "type": int,
        "default": 1,
        "help": "id under which the run is exported, with --keywords",
    },
    "--backfill": {
        "action": "store_true",
        "help": "top up short results from the feed search",
    },
    "--by-month": {
        "metavar": "BACKLOG_NAME",
        "help": "publish after each month, resuming the named backlog",
    },
    "--every": {
        "help": "keep running with this pause, such as '1 minute' (default: stop when caught up)"
    },
    "--campaign": {
        "type": int,
        "metavar": "ID",
        "help": "only this campaign (default: all)",
    },
    "--stores": {"required": True, "help": "output folder of an earlier job"},
    "--pages": {"required": True, "help": "folder of KEY.html files"},
    "--records": {"required": True, "help": "folder of KEY.json files"},
    "--list-only": {
        "action": "store_true",
        "help": "write nothing; list what a real run would list",
    },
    "--parsed": {
        "help": "folder of parsed pages, which jobs may share (default: OUTPUT/parsed)"
    },
    "--delivery": {
        "help": "name under which the changes are logged (default: one delivery per calendar month)"
    },
    "key": {"help": "a record key"},
    "urls": {"nargs": "+", "metavar": "url", "help": "a post's address"},
    "kind": {"choices": STORES},
    "store": {"help": "folder of the store"},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": queries.by_name(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}


def _open_master_store(spark: SparkSession, args: Namespace) -> MasterStore:
    initial_df = (
        load_master(spark, args.initial_master) if args.initial_master else None
    )
    return MasterStore(spark, args.master or f"{args.output}/master", initial_df)


def _open_parsed_pages(spark: SparkSession, args: Namespace) -> ParsedPages:
    return ParsedPages(spark, args.parsed or f"{args.output}/parsed")


def _print_totals(summaries: DataFrame, args: Namespace, master: MasterStore) -> None:
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in RUN_COUNTS)
    totals = summaries.agg(
        F.count("*").alias("runs"), *sums, F.max("master_rows").alias("master_rows")
    )
    _print_metrics_row(totals)
    print(f"outputs: {args.output}\nmaster: {master.versions.folder.path}")


def _print_metrics_row(metrics_df: DataFrame) -> None:
    for row in metrics_df.take(1):
        _print_metrics(row.asDict())


def _print_metrics(metrics: Mapping[str, object]) -> None:
    print(", ".join(f"{name}: {value}" for name, value in metrics.items()))


def _read_output_table(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return VersionedTable(spark, f"{args.output}/{name}").read()


def _filter_by_campaign(df: DataFrame, args: Namespace) -> DataFrame:
    return (
        df if args.campaign is None else df.where(F.col("campaign_id") == args.campaign)
    )


def _cmd_campaigns(spark: SparkSession, args: Namespace) -> None:
    """Run campaigns, write their reports and update the master."""
    inputs = Campaigns.read(
        spark, args.data, site=args.site, extraction=args.extraction
    )
    master = _open_master_store(spark, args)
    inputs.campaigns = _filter_by_campaign(inputs.campaigns, args)
    run_campaigns(
        inputs,
        CampaignOutputs(spark, args.output, _open_parsed_pages(spark, args)),
        master,
        summarise=True,
    )
    _print_totals(_read_output_table(spark, args, "summaries"), args, master)
    if inputs.forms.count() == 1:
        _print_metrics_row(_read_output_table(spark, args, "kpis"))


def _cmd_reports(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh all campaign reports with new forms, searches and pages."""
    reports = LiveReports(spark, args.output, args.site, args.extraction)
    inputs = Campaigns.read(spark, args.data)
    tables = inputs.campaigns, inputs.responses, inputs.fetches
    for refresh in (
        [reports.refresh(args.delivery, *tables)]
        if args.delivery
        else reports.refresh_by_month(*tables)
    ):
        _print_metrics(asdict(refresh))


def _cmd_downloads(spark: SparkSession, args: Namespace) -> None:
    """Export one CSV file and one JSON file per campaign from a campaign job's output."""
    records = CampaignOutputs(spark, args.stores).records
    posts = records.read() if args.campaign is None else records.get(args.campaign)
    print(f"files: {write_downloads(posts, args.output)}\noutputs: {args.output}")


def _cmd_keywords(spark: SparkSession, args: Namespace) -> None:
    """Ingest posts found by keyword searches."""
    if args.keywords:
        runs = single_run(spark, args.keywords, args.top, args.run_id)
    else:
        runs = read_table(spark, args.data, "keyword_runs")
    responses = read_table(spark, args.data, "search_responses")
    fetches = read_table(spark, args.data, "page_fetches", spread=True)
    outputs = KeywordOutputs(spark, args.output, _open_parsed_pages(spark, args))
    master = _open_master_store(spark, args)
    ingest_keywords(
        runs,
        responses,
        fetches,
        outputs,
        master,
        args.site,
        args.backfill,
        summarise=True,
    )
    _print_totals(_read_output_table(spark, args, "summaries"), args, master)


def _cmd_folder(spark: SparkSession, args: Namespace) -> None:
    """Ingest posts from a folder of saved pages."""
    folder = Folder(spark, args.files)
    master = _open_master_store(spark, args)
    idempotency_key = IdempotencyKey(f"{args.run_name}/folder")
    pages = materialize(folder.listing(PAGE_SUFFIX))
    if master.includes(idempotency_key):
        print(f"The run {args.run_name} was finished before")
    elif pages.isEmpty():
        print(f"No page files in {args.files}")
    else:
        ingest_files(
            folder.read(pages),
            FolderOutputs(spark, args.output),
            master,
            idempotency_key,
            summarise=True,
        )
        _print_totals(_read_output_table(spark, args, "summaries"), args, master)


def _cmd_watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder for saved pages and keep the latest record for each post."""
    poll_interval = (
        args.every
        and spark.range(1).select(F.expr(f"INTERVAL {args.every}")).first()[0]
    )
    while True:
        with scratch_scope(spark):
            FolderWatch(spark, args.output).catch_up_with_folder(args.files)
        if not args.every:
            return
        time.sleep(poll_interval.total_seconds())


def _cmd_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the folder, keyword and campaign jobs against the same master."""
    master = _open_master_store(spark, args)
    refresh_master(
        spark, args.data, args.output, master, args.run_name, args.site, summarise=True
    )
    _print_totals(read_summaries(spark, args.output), args, master)


def _cmd_import(spark: SparkSession, args: Namespace) -> None:
    """Import page and record files, named by record key, into an archive and a record store."""
    stores = KeywordOutputs(spark, args.output)
    imported = import_keyed_files(
        args.pages, args.records, stores.archive, stores.records
    )
    origin_counts = (
        F.count_if(F.col("origin") == origin).alias(origin)
        for origin in ("page", "record", "both")
    )
    _print_metrics_row(imported.agg(*origin_counts))


def _cmd_show(spark: SparkSession, args: Namespace) -> None:
    """Print the full page and record stored under a key, one JSON line each."""
    stores = KeywordOutputs(spark, args.stores)
    page = (
        stores.archive.get(args.key)
        .select(F.to_json(F.struct("*"), dict(JSON_LINES.options)))
        .first()
    )
    print(
        page[0] if page else "null",
        stores.records.json_of(args.key) or "null",
        sep="\n",
    )


def _cmd_rows(spark: SparkSession, args: Namespace) -> None:
    """Print the first master row for each URL as a JSON line, reading only the matching buckets."""
    urls_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(args.urls)).alias("url")
    )
    matched_df = MasterStore(spark, args.store).read_for(urls_df).orderBy("row_no")
    for (line,) in matched_df.select(
        F.to_json(F.struct("*"), dict(JSON_LINES.options))
    ).toLocalIterator():
        print(line)


def _cmd_clean(spark: SparkSession, args: Namespace) -> None:
    """Compact a store to its current state and list the folders that can then be deleted."""
    store = STORES[args.kind](spark, args.store)
    metrics = asdict(clean_store(store, args.list_only))
    removable = metrics.pop("removable")
    _print_metrics(metrics)
    print(
        (
            "These can go:"
            if store.is_compact()
            else "Only after a real run can these go:"
        ),
        *removable,
        sep="\n",
    )


def _cmd_repair(spark: SparkSession, args: Namespace) -> None:
    """Restore master values that were erased by later, less complete records."""
    records = read_table(spark, args.data, "post_records")
    restored = repair_master(
        _open_master_store(spark, args), records, f"{args.output}/restored", args.site
    )
    print(f"values restored: {restored.count()}")


def _cmd_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the post_records table into the master."""
    records = read_table(spark, args.data, "post_records")
    if args.by_month:
        merge_by_month(records, _open_master_store(spark, args), args.by_month)
    else:
        merge_records(
            records, _open_master_store(spark, args), f"{args.output}/unknown_writers"
        )


def _cmd_load_records(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of JSON record files into a table."""
    upkeep.load_record_files(read_record_folder(spark, args.files), args.output)


def _cmd_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a lost master from a folder of JSON record files."""
    outputs = RebuildOutputs(spark, args.output)
    master = MasterStore(spark, args.master or f"{args.output}/master")
    rebuild_master(read_record_folder(spark, args.files), outputs, master)
    _print_metrics(
        {
            "master_rows": master.read().count(),
            "rejected": outputs.rejected.read().count(),
        }
    )


def _cmd_audit(spark: SparkSession, args: Namespace) -> None:
    """Audit the master and split it into valid and flagged rows."""
    upkeep.audit_master(_open_master_store(spark, args).read(), args.output, args.site)


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the master with one row per post."""
    upkeep.compact_master(_open_master_store(spark, args).read(), args.output)


def _cmd_sheet(spark: SparkSession, args: Namespace) -> None:
    """Export the master as CSV."""
    write_master_csv(_open_master_store(spark, args).read(), f"{args.output}/sheet")


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in its input tables."""
    job_class, tables = STREAMS[args.stream]
    arg_factories = {
        MasterUpsert: lambda: [_open_master_store(spark, args)],
        CompanyKpis: lambda: [read_table(spark, args.data, "tracked_companies")],
        NewCandidates: lambda: [args.site],
        SearchToFetch: lambda: [args.site],
    }
    job = job_class(spark, args.output, *arg_factories.get(job_class, list)())
    job.start(
        *(stream_table(spark, args.data, name) for name in tables), every=args.every
    ).awaitTermination()


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result as Parquet."""
    publish_table(queries.by_name()[args.query](spark, args.data), args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="postlens",
        description="Find, read, merge and report on social-media posts.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str, requires_output: bool = True
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--output") if requires_output else options:
            subparser.add_argument(option, **OPTIONS[option])

    master_options = ("--master", "--initial-master")
    add_command(
        "campaigns",
        _cmd_campaigns,
        "--data",
        *master_options,
        "--site",
        "--extraction",
        "--campaign",
        "--parsed",
    )
    add_command(
        "reports", _cmd_reports, "--data", "--site", "--extraction", "--delivery"
    )
    add_command("downloads", _cmd_downloads, "--stores", "--campaign")
    add_command(
        "keywords",
        _cmd_keywords,
        "--data",
        *master_options,
        "--site",
        "--keywords",
        "--top",
        "--run-id",
        "--backfill",
        "--parsed",
    )
    add_command("folder", _cmd_folder, "--files", *master_options, "--run-name")
    add_command("watch", _cmd_watch, "--files", "--every")
    add_command(
        "refresh", _cmd_refresh, "--data", *master_options, "--site", "--run-name"
    )
    add_command("merge", _cmd_merge, "--data", *master_options, "--by-month")
    add_command("load-records", _cmd_load_records, "--files")
    add_command("rebuild", _cmd_rebuild, "--files", "--master")
    add_command("import", _cmd_import, "--pages", "--records")
    add_command("show", _cmd_show, "key", "--stores", requires_output=False)
    add_command("rows", _cmd_rows, "store", "urls", requires_output=False)
    add_command(
        "clean", _cmd_clean, "kind", "store", "--list-only", requires_output=False
    )
    add_command("repair", _cmd_repair, "--data", *master_options, "--site")
    add_command("audit", _cmd_audit, *master_options, "--site")
    add_command("compact", _cmd_compact, *master_options)
    add_command("sheet", _cmd_sheet, *master_options)
    add_command(
        "stream", _cmd_stream, "stream", "--data", *master_options, "--site", "--every"
    )
    add_command("query", _cmd_query, "query", "--data")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(get_session(), args)
