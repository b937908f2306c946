"""Queries that discover candidate URLs from campaign forms and keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import urls
from postlens.operators import fetching, forms, keywords, search, search_plan
from postlens.operators.logs import Log
from postlens.plans.campaigns import Campaigns
from postlens.plans.upkeep import flatten_searches
from postlens.scratch import new_scratch_path
from postlens.site import DEFAULT_SITE
from postlens.sources.tables import read_table


def _read_responses(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "search_responses", spread)


def _load_campaigns(
    spark: SparkSession, data_dir: str, search_mode: str | None = None
) -> Campaigns:
    campaigns = read_table(spark, data_dir, "campaigns")
    return Campaigns(
        (
            campaigns.where(F.col("search_mode") == search_mode)
            if search_mode
            else campaigns
        ),
        _read_responses(spark, data_dir),
    )


def _load_keyword_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.keyword_candidates(
        read_table(spark, data_dir, "keyword_runs"),
        _read_responses(spark, data_dir),
        DEFAULT_SITE,
    )


def split_term_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each form's keywords, companies, URLs, filter names and slugs, preserving their order."""
    return forms.explode_terms(
        forms.parse_forms(read_table(spark, data_dir, "campaigns"))
    )


def scan_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all stored search responses into ranked hits, quarantining failed responses."""
    return flatten_searches(
        _read_responses(spark, data_dir, spread=True), new_scratch_path(spark)
    )


def search_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed or unparseable search responses with the failure reason."""
    return search.get_search_failures(
        search.with_hits(_read_responses(spark, data_dir))
    )


def search_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links that were added, dropped or reranked between each query's two latest responses."""
    return search.compute_rank_changes(_read_responses(spark, data_dir, spread=True))


def extract_company_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the company slug from each fetched URL, falling back to the last path segment."""
    url = F.col("fetched_url")
    return (
        read_table(spark, data_dir, "page_fetches")
        .select(url)
        .distinct()
        .select(
            url,
            urls.company_slug(url).alias("slug"),
            F.isnotnull(urls.slug_after_company(url)).alias("from_company_path"),
        )
    )


def discover_company_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate slugs for each company name in the campaign filters, ranked best first."""
    company_names = forms.parse_forms(read_table(spark, data_dir, "campaigns")).select(
        F.explode("filter_names").alias("company_name")
    )
    discovered_slugs = forms.discover_slugs(
        company_names.distinct(),
        Log.of_answers(_read_responses(spark, data_dir)),
        DEFAULT_SITE,
    )
    ranked_slugs = discovered_slugs.select(
        "company_name", F.posexplode("found").alias("pos", "slug")
    )
    return ranked_slugs.withColumn("pos", F.col("pos") + 1)


def resolve_company_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's user-entered slugs, supplemented with discovered slugs."""
    return forms.explode_slugs(_load_campaigns(spark, data_dir).forms)


def expand_event_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the ordered, deduplicated search queries for each event campaign."""
    return _load_campaigns(spark, data_dir, "event").queries()


def expand_company_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the ordered, deduplicated search queries for each company campaign."""
    return _load_campaigns(spark, data_dir, "company").queries()


def expand_keyword_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the primary and backfill queries for each keyword in each run."""
    runs = read_table(spark, data_dir, "keyword_runs")
    return keywords.keyword_queries(runs, DEFAULT_SITE).drop("started_at")


def campaign_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's distinct candidate URLs with their fetch order."""
    return fetching.with_fetch_sequence(
        _load_campaigns(spark, data_dir).candidates, "campaign_id"
    )


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct post URLs found by each keyword run with their fetch order."""
    return fetching.with_fetch_sequence(_load_keyword_urls(spark, data_dir), "run_id")


def backfill_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's top hits, backfilled from the feed search when there are too few."""
    runs = read_table(spark, data_dir, "keyword_runs")
    hits = keywords.keyword_hits(
        runs, _read_responses(spark, data_dir), DEFAULT_SITE, backfill=True
    )
    return hits.drop("started_at")


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each campaign candidate to its latest stored page, or report why the page is missing."""
    fetches = read_table(spark, data_dir, "page_fetches")
    candidates = _load_campaigns(spark, data_dir).candidates.drop("cut_off")
    return fetching.with_page_status(candidates, fetches).withColumnRenamed(
        "fetched_url", "url"
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate URLs from campaigns and keyword runs that need a new fetch."""
    candidate_urls = (
        _load_campaigns(spark, data_dir)
        .candidates.select("fetched_url")
        .union(_load_keyword_urls(spark, data_dir).select("fetched_url"))
    )
    return fetching.build_refetch_queue(
        candidate_urls, read_table(spark, data_dir, "page_fetches")
    )


def plan_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct pending paid searches for campaigns and keyword runs, with the hit count to request."""
    runs = read_table(spark, data_dir, "keyword_runs")
    required_searches = (
        _load_campaigns(spark, data_dir)
        .wanted_searches()
        .unionByName(
            keywords.keyword_queries(runs, DEFAULT_SITE, backfill=False),
            allowMissingColumns=True,
        )
    )
    searches_by_run = required_searches.select(
        "query_text", "top_n", F.struct("campaign_id", "run_id").alias("run")
    )
    return search_plan.plan_searches(searches_by_run, _read_responses(spark, data_dir))
