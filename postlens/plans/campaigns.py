"""Campaign pipeline: parse forms, look up search results and stored pages, build reports and update the master."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.counts import COUNTS, zero_filled
from postlens.functions.dates import parse_local_date
from postlens.functions.text import match_key
from postlens.operators.companies import matches_any_company, with_match_evidence
from postlens.operators.extraction import ExtractionMode, parse_pages
from postlens.operators.forms import (
    SEARCHING_MODES,
    SLUG_LOOKUP_TOP_N,
    has_company_filter,
    parse_forms,
    resolve_slugs,
)
from postlens.operators.logs import FETCH_ORDER, Log
from postlens.operators.merging import aggregate_patches
from postlens.operators.query_expansion import build_campaign_queries, with_query_pos
from postlens.operators.reporting import kpis, out_of_range, to_report_rows
from postlens.operators.run_summary import summarise_runs
from postlens.operators.search import top_hits, with_hits
from postlens.plans.parallel import run_concurrently
from postlens.schemas import POST_SCHEMA, REPORT_SCHEMA
from postlens.scratch import materialize
from postlens.site import DEFAULT_SITE, Site
from postlens.sources.formats import JSON_LINES, CSV
from postlens.sources.keyed import RunExport
from postlens.sources.parsed_pages import ParsedPages
from postlens.sources.stores import MasterStore
from postlens.sources.tables import read_table
from postlens.sources.versions import IdempotencyKey, publish_table

# Default number of hits per query when the form does not set top_n.
CAMPAIGN_TOP_N = 8
# Characters of content shown in the audit trail for a post without a title.
PREVIEW_LENGTH = 120
# Possible outcomes for a candidate URL, in evaluation order.
OUTCOMES = ("failed", "not_company", "out_of_range", "kept")

_PARSED_FIELDS = tuple(
    name for name in POST_SCHEMA if name not in ("fetched_url", "source_file")
)


@dataclass
class Campaigns:
    """Processes all campaigns in a table as one batch. Shared stages are computed once.

    If ``horizon`` is set, lookups are point-in-time: each campaign sees only the search responses and
    pages stored as of its submission time plus the horizon.
    """

    campaigns: DataFrame
    responses: DataFrame
    fetches: DataFrame | None = None
    site: Site = DEFAULT_SITE
    extraction: ExtractionMode = ExtractionMode.STANDARD
    horizon: timedelta | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, **options: object) -> "Campaigns":
        """Load campaigns from a directory of input tables."""
        forms, responses = (
            read_table(spark, data_dir, name)
            for name in ("campaigns", "search_responses")
        )
        return cls(
            forms,
            responses,
            read_table(spark, data_dir, "page_fetches", spread=True),
            **options,
        )

    @cached_property
    def forms(self) -> DataFrame:
        """One row per campaign, with its parsed term lists and resolved ``slugs``."""
        forms = parse_forms(self.campaigns).withColumns(
            {
                "top_n": F.coalesce("top_n", F.lit(CAMPAIGN_TOP_N)),
                "cut_off": F.col("submitted_at") + F.lit(self.horizon or timedelta()),
            }
        )
        return materialize(
            resolve_slugs(forms, Log.of_answers(self.responses), self.site, self._as_of)
        )

    @cached_property
    def searches(self) -> DataFrame:
        """One row per campaign and query, with the on-site ``links`` among the response's top hits."""
        queries = build_campaign_queries(self.forms, self.site, "top_n", "cut_off")
        search_results = Log.of_answers(self.responses).look_up(
            queries, with_hits, self._as_of
        )
        links = F.filter(
            top_hits(F.col("top_n"))["link"], lambda link: self.site.hosts(link)
        )
        return materialize(
            search_results.withColumn("links", F.array_distinct(links)).drop("hits")
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """Distinct candidate URLs (``fetched_url``) per campaign, from search results or pasted into the form."""
        search_urls = self.searches.select(
            "campaign_id", "cut_off", F.explode("links").alias("fetched_url")
        )
        pasted_urls = self.forms.select(
            "campaign_id", "cut_off", F.explode(_pasted_urls()).alias("fetched_url")
        )
        return materialize(search_urls.union(pasted_urls).distinct())

    def queries(self) -> DataFrame:
        """Return each campaign's distinct queries, numbered in request order."""
        numbered_queries = with_query_pos(build_campaign_queries(self.forms, self.site))
        return numbered_queries.select("campaign_id", "query_pos", "query_text")

    def slug_lookups(self) -> DataFrame:
        """Return ``campaign_id`` and the lookup ``query_text`` for each company name not covered by an earlier slug."""
        names = self.forms.select("campaign_id", F.explode("looked_up").alias("name"))
        return names.select(
            "campaign_id",
            self.site.query("slug_lookup", company=F.col("name")).alias("query_text"),
        )

    def wanted_searches(self) -> DataFrame:
        """Return ``campaign_id``, ``query_text`` and ``top_n`` for every search request the campaigns would send."""
        queries = build_campaign_queries(self.forms, self.site, "top_n").select(
            "campaign_id", "query_text", "top_n"
        )
        return queries.union(
            self.slug_lookups().withColumn("top_n", F.lit(SLUG_LOOKUP_TOP_N))
        )

    def failed_searches(self) -> DataFrame:
        """Return the queries whose response is missing or unreadable, with the failure ``reason``."""
        reason = F.when(F.isnull("response_id"), "no_answer").when(
            ~F.col("readable"), "unreadable"
        )
        classified = self.searches.select(
            "campaign_id", "query_text", reason.alias("reason")
        )
        return classified.where(F.isnotnull("reason"))

    def outcomes(self, *fields: str, posts: Log | None = None) -> DataFrame:
        """Return each candidate with its first matching outcome in ``OUTCOMES`` and the requested post fields.

        Records are read from ``posts``, a ``ParsedPages`` log. If it is omitted, only the required fields are
        parsed and nothing is cached. Either way, each page is read once, however many campaigns reference it.
        """

        def project_records(records: DataFrame) -> DataFrame:
            published_date = parse_local_date(F.col("date_published")).alias("day")
            return with_match_evidence(records).select(
                "fetched_url", *FETCH_ORDER, "evidence", published_date, *fields
            )

        def parse_and_project(pages: DataFrame) -> DataFrame:
            return materialize(project_records(parse_pages(pages, self.extraction)))

        log, transform = (
            (posts, project_records)
            if posts
            else (Log.of_pages(self.fetches), parse_and_project)
        )
        slugs = F.when(F.size("typed_slugs") > 0, F.col("typed_slugs")).otherwise(
            F.col("slugs")
        )
        filters = self.forms.select(
            "campaign_id",
            "submitted_at",
            "start_date",
            "end_date",
            has_company_filter().alias("by_company"),
            F.transform("filter_names", match_key).alias("name_keys"),
            F.transform(slugs, match_key).alias("slug_keys"),
        )
        outcome = (
            F.when(F.isnull("fetch_id"), "failed")
            .when(
                F.col("by_company")
                & ~matches_any_company(F.col("name_keys"), F.col("slug_keys")),
                "not_company",
            )
            .when(
                out_of_range(F.col("day"), F.col("start_date"), F.col("end_date")),
                "out_of_range",
            )
            .otherwise("kept")
        )
        return (
            log.look_up(self.candidates, transform, self._as_of)
            .join(filters, "campaign_id", "left")
            .select(
                "campaign_id",
                "submitted_at",
                "fetched_url",
                outcome.alias("outcome"),
                *fields,
            )
        )

    def records(self, posts: Log | None = None) -> DataFrame:
        """Return each candidate with its outcome and full post record."""
        return self.outcomes(*_PARSED_FIELDS, posts=posts)

    def kept_records(self) -> DataFrame:
        """Return the full post record for each candidate whose outcome is ``kept``."""
        return _filter_kept(self.records()).withColumn(
            "source_file", F.lit(None).cast("string")
        )

    def report(self, posts: Log | None = None) -> DataFrame:
        """Return the engagement report, with one row per campaign and kept candidate."""
        return _build_report(
            self.outcomes(
                "url", "title", "author", "date_published", *COUNTS, posts=posts
            )
        )

    def kpis(self) -> DataFrame:
        """Return each campaign's totals and averages over its kept posts."""
        return kpis(_filter_kept(self.outcomes(*COUNTS)), self.forms, "campaign_id")

    def audit_trail(self) -> DataFrame:
        """Return the outcome of each candidate, with a preview for kept posts."""
        preview = F.coalesce(
            "title", F.substring("content", 1, PREVIEW_LENGTH), F.lit("")
        )
        return self.outcomes("url", "title", "content").select(
            "campaign_id",
            F.col("fetched_url").alias("url"),
            "outcome",
            F.col("url").alias("post_url"),
            F.when(F.col("outcome") == "kept", preview).alias("preview"),
        )

    def funnel(self, outcomes: DataFrame) -> DataFrame:
        """Return per-campaign counts for each funnel stage, from queries built to posts kept."""
        query_counts = self.searches.groupBy("campaign_id").agg(
            F.count("*").alias("queries_built"),
            F.count_if(~F.col("readable").eqNullSafe(True)).alias("queries_failed"),
        )
        outcome_counts = outcomes.groupBy("campaign_id").agg(
            F.count("*").alias("candidates"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES),
        )
        return (
            self.forms.select(
                "campaign_id",
                F.size(_pasted_urls()).cast("bigint").alias("urls_pasted"),
            )
            .join(query_counts, "campaign_id", "left")
            .join(outcome_counts, "campaign_id", "left")
            .select(
                "campaign_id",
                "queries_built",
                "queries_failed",
                "urls_pasted",
                "candidates",
                *OUTCOMES,
            )
            .fillna(0)
        )

    def flags(self, outcomes: DataFrame) -> DataFrame:
        """Return the campaigns with no kept posts, flagged with the first stage that produced nothing."""
        flag = (
            F.when(
                F.col("search_mode").isin(*SEARCHING_MODES)
                & (F.col("queries_built") == 0),
                "no_query",
            )
            .when(F.col("candidates") == 0, "no_url")
            .otherwise("no_post")
        )
        empty_campaigns = self.funnel(outcomes).where(F.col("kept") == 0)
        return empty_campaigns.join(self.campaigns, "campaign_id").select(
            "campaign_id", flag.alias("flag")
        )

    def query_yield(self) -> DataFrame:
        """Return per-query counts of URLs found, URLs kept, and kept URLs that it found first or exclusively."""
        searches = materialize(
            with_query_pos(
                self.searches.select("campaign_id", "emitted", "query_text", "links")
            )
        )
        kept_hits = materialize(
            searches.select(
                "campaign_id", "query_pos", F.explode("links").alias("fetched_url")
            ).join(
                _filter_kept(self.outcomes()),
                ["campaign_id", "fetched_url"],
                "left_semi",
            )
        )
        query_keys = ["campaign_id", "query_pos"]
        kept_counts = kept_hits.groupBy(*query_keys).agg(
            F.count("*").alias("urls_kept")
        )
        attribution_counts = (
            kept_hits.groupBy("campaign_id", "fetched_url")
            .agg(F.min("query_pos").alias("query_pos"), F.count("*").alias("finders"))
            .groupBy(*query_keys)
            .agg(
                F.count("*").alias("urls_first"),
                F.count_if(F.col("finders") == 1).alias("urls_only"),
            )
        )
        return (
            searches.select(
                *query_keys,
                "query_text",
                F.size("links").cast("bigint").alias("urls_found"),
            )
            .join(kept_counts, query_keys, "left")
            .join(attribution_counts, query_keys, "left")
            .fillna(0)
        )

    @property
    def _as_of(self) -> str | None:
        return None if self.horizon is None else "cut_off"


class CampaignOutputs:
    """The exports in a campaign job's output directory, each retrievable with ``get(campaign_id)``.

    Pass the same ``parsed`` cache to several jobs to avoid parsing pages more than once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, parsed: ParsedPages | None = None
    ):
        key_schema = {"campaign_id": "bigint"}
        sort_columns = ["fetched_url"]
        report_schema = {**key_schema, "fetched_url": "string", **REPORT_SCHEMA}
        self.folder = folder
        self.parsed = parsed or ParsedPages(spark, f"{folder}/parsed")
        self.records = RunExport(
            spark,
            f"{folder}/records",
            {**key_schema, **POST_SCHEMA},
            [*key_schema],
            sort_columns,
            JSON_LINES,
        )
        self.report = RunExport(
            spark, f"{folder}/report", report_schema, [*key_schema], sort_columns, CSV
        )


def build_master_patches(records: DataFrame) -> DataFrame:
    """Aggregate the kept rows of ``Campaigns.records`` into master patches, in submission order."""
    kept_records = _filter_kept(records).withColumns(
        {"writer": F.lit("campaign"), "source_file": F.lit(None).cast("string")}
    )
    return aggregate_patches(
        kept_records, ["submitted_at", "campaign_id", "fetched_url"]
    )


def run_campaigns(
    batch: Campaigns,
    outputs: CampaignOutputs,
    master: MasterStore,
    idempotency_key: IdempotencyKey | None = None,
    summarise: bool = False,
) -> DataFrame:
    """Write all campaign outputs, update the master and return the report.

    In addition to the exports, this writes the ``kpis``, ``failed_searches``, ``skipped`` and ``flags``
    tables, plus ``summaries`` if ``summarise`` is set. Each output is fully overwritten and the master
    is published last, so an interrupted job is safe to rerun. A rerun parses only new fetches.
    """
    records = materialize(
        batch.records(outputs.parsed.over(batch.fetches, batch.extraction))
    )
    skipped = records.where(F.col("outcome") != "kept").select(
        "campaign_id", "fetched_url", F.col("outcome").alias("reason")
    )
    output_dir = outputs.folder
    draft, *_ = run_concurrently(
        records.sparkSession,
        lambda: master.draft(build_master_patches(records), idempotency_key),
        lambda: outputs.records.replace(
            _filter_kept(records).withColumns(zero_filled(*COUNTS))
        ),
        lambda: outputs.report.replace(_build_report(records)),
        lambda: publish_table(
            kpis(_filter_kept(records), batch.forms, "campaign_id"),
            f"{output_dir}/kpis",
        ),
        lambda: publish_table(batch.failed_searches(), f"{output_dir}/failed_searches"),
        lambda: publish_table(skipped, f"{output_dir}/skipped"),
        lambda: publish_table(batch.flags(records), f"{output_dir}/flags"),
    )
    if summarise:
        runs, attempts = (
            df.withColumnRenamed("campaign_id", "run_id")
            for df in (batch.forms, records)
        )
        summaries = summarise_runs(
            "campaign", runs, ["submitted_at", "run_id"], attempts, master
        )
        publish_table(summaries, f"{output_dir}/summaries")
    master.publish(draft)
    return _build_report(records)


def _pasted_urls() -> Column:
    return F.when(F.col("search_mode") == "urls", F.col("pasted_urls")).otherwise(
        F.array()
    )


def _filter_kept(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == "kept")


def _build_report(outcomes: DataFrame) -> DataFrame:
    return to_report_rows(_filter_kept(outcomes), "campaign_id", "fetched_url")
