"""Run all three ingestion jobs against one master."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from postlens.plans.campaigns import CampaignOutputs, Campaigns, run_campaigns
from postlens.plans.folder_ingest import FolderOutputs, ingest_files
from postlens.plans.keyword_ingest import KeywordOutputs, ingest_keywords
from postlens.scratch import scratch_scope
from postlens.site import DEFAULT_SITE, Site
from postlens.sources.parsed_pages import ParsedPages
from postlens.sources.stores import MasterStore
from postlens.sources.tables import read_table
from postlens.sources.versions import IdempotencyKey, VersionedTable

# Job names in execution order. Each is also the name of the job's output directory.
JOBS = ("folder", "keywords", "campaigns")


def refresh_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    master: MasterStore,
    run_name: str,
    site: Site = DEFAULT_SITE,
    summarise: bool = False,
) -> int:
    """Run the folder, keyword and campaign jobs in that order, publishing the master after each.

    Rerunning with the same ``run_name`` resumes from the first incomplete job. The parsed page cache is
    shared between the jobs and with later refreshes. Returns the number of fetches parsed.
    """
    parsed_pages = ParsedPages(spark, f"{output_dir}/parsed")
    responses = read_table(spark, data_dir, "search_responses")
    fetches = read_table(spark, data_dir, "page_fetches", spread=True)

    def run_folder_job(idempotency_key: IdempotencyKey) -> None:
        files = read_table(spark, data_dir, "saved_files", spread=True)
        ingest_files(
            files,
            FolderOutputs(spark, f"{output_dir}/folder"),
            master,
            idempotency_key,
            summarise,
        )

    def run_keyword_job(idempotency_key: IdempotencyKey) -> None:
        runs = read_table(spark, data_dir, "keyword_runs")
        outputs = KeywordOutputs(spark, f"{output_dir}/keywords", parsed_pages)
        ingest_keywords(
            runs,
            responses,
            fetches,
            outputs,
            master,
            site,
            step=idempotency_key,
            summarise=summarise,
        )

    def run_campaign_job(idempotency_key: IdempotencyKey) -> None:
        batch = Campaigns(
            read_table(spark, data_dir, "campaigns"), responses, fetches, site
        )
        run_campaigns(
            batch,
            CampaignOutputs(spark, f"{output_dir}/campaigns", parsed_pages),
            master,
            idempotency_key,
            summarise,
        )

    for name, job in zip(JOBS, (run_folder_job, run_keyword_job, run_campaign_job)):
        idempotency_key = IdempotencyKey(f"{run_name}/{name}")
        if not master.includes(idempotency_key):
            with scratch_scope(spark):
                job(idempotency_key)
    return parsed_pages.pages_parsed


def read_summaries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all run summaries written by a refresh with ``summarise`` enabled."""
    return reduce(
        DataFrame.union,
        (VersionedTable(spark, f"{output_dir}/{job}/summaries").read() for job in JOBS),
    )
