"""Incrementally refresh campaign reports as forms, search responses and pages arrive."""

from dataclasses import asdict, dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import month_start
from postlens.operators.extraction import ExtractionMode
from postlens.operators.joins import lookup_join
from postlens.operators.logs import HTTP_OK, Log
from postlens.operators.reporting import KPIS, kpis
from postlens.plans.campaigns import Campaigns
from postlens.plans.parallel import run_concurrently
from postlens.schemas import INPUT_TABLES, REPORT_SCHEMA, Schema
from postlens.scratch import materialize, scratch_scope
from postlens.site import DEFAULT_SITE, Site
from postlens.sources.parsed_pages import ParsedPages
from postlens.sources.table_set import TableSet
from postlens.sources.versions import Version

_ROW_KEY: Schema = {"campaign_id": "bigint", "fetched_url": "string"}
TABLES: dict[str, Schema] = {
    "forms": INPUT_TABLES["campaigns"],
    "answers": INPUT_TABLES["search_responses"],
    # Dependencies: the queries and URLs whose responses and pages feed each campaign's report.
    "needs": {"campaign_id": "bigint", "need": "string"},
    "report": {**_ROW_KEY, **REPORT_SCHEMA},
    "kpis": {"campaign_id": "bigint", **KPIS},
    "changes": {
        "delivery": "string",
        **_ROW_KEY,
        "change_kind": "string",
        **REPORT_SCHEMA,
        "previous_engagement": "bigint",
    },
}


@dataclass(frozen=True)
class RefreshResult:
    """Metrics from processing one delivery (a batch of new input rows)."""

    delivery: str
    pages_parsed: int
    campaigns_rerun: int
    rows_changed: int


class LiveReports:
    """Maintains the ``report`` and ``kpis`` tables for all campaigns, plus a full ``changes`` log.

    The folder also holds the state needed by later refreshes: forms, search responses and parsed pages.
    Each refresh therefore needs only the newly arrived rows. Concurrent refreshes are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        site: Site = DEFAULT_SITE,
        extraction: ExtractionMode = ExtractionMode.STANDARD,
    ):
        self.spark = spark
        self.site = site
        self.extraction = extraction
        self.tables = TableSet(spark, f"{folder}/tables", TABLES)
        self.parsed = ParsedPages(spark, f"{folder}/parsed")

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table in ``TABLES``."""
        return self.tables.read(name)

    def refresh(
        self,
        delivery: str,
        campaigns: DataFrame,
        responses: DataFrame,
        fetches: DataFrame,
    ) -> RefreshResult:
        """Ingest new rows from the three input tables and publish all tables atomically.

        The resulting report matches a full recompute over all rows received, regardless of arrival order.
        Only campaigns that are new or depend on a delivered response or page are recomputed. Each
        added, removed or changed report row is logged under the ``delivery`` name.

        An interrupted refresh is safe to rerun. Previously delivered rows are not parsed again,
        and nothing is published if there are no new rows.
        """
        with scratch_scope(self.spark):
            base_version = self.tables.versions.current()
            parsed_before = self.parsed.pages_parsed
            form_parts, response_parts, urls = run_concurrently(
                self.spark,
                partial(self._keep_forms, campaigns, base_version),
                partial(self._keep_answers, responses, base_version),
                partial(self._keep_pages, fetches),
            )
            new_parts = {"forms": form_parts, "answers": response_parts}
            forms, all_responses = (
                self.tables.read(
                    name, self.tables.parts(name, base_version) + new_parts[name]
                )
                for name in new_parts
            )

            updated_dependencies = urls.union(
                self.tables.read("answers", response_parts).select("query_text")
            ).distinct()
            dependents = lookup_join(
                self._stored("needs", base_version),
                updated_dependencies.toDF("need"),
                ["need"],
                "left_semi",
            )
            affected_ids = dependents.select("campaign_id").union(
                self.tables.read("forms", form_parts).select("campaign_id")
            )
            affected_forms = materialize(
                forms.join(affected_ids.distinct(), "campaign_id", "left_semi")
            )
            new_parts |= self._rerun(
                Campaigns(affected_forms, all_responses, site=self.site),
                delivery,
                base_version,
            )

            append_only_tables = ("forms", "answers", "changes")
            new_row_counts = {
                name: self.tables.read(name, new_parts[name]).count()
                for name in append_only_tables
            }
            result = RefreshResult(
                delivery,
                self.parsed.pages_parsed - parsed_before,
                affected_forms.count(),
                new_row_counts["changes"],
            )
            if any(new_row_counts.values()):
                combined_parts = {
                    name: self.tables.parts(name, base_version) + new_parts[name]
                    for name in append_only_tables
                }
                self.tables.publish(
                    base_version, new_parts | combined_parts, **asdict(result)
                )
            else:
                self.tables.versions.discard(
                    base_version.followed_by(
                        [part for parts in new_parts.values() for part in parts]
                    )
                )
            return result

    def refresh_by_month(
        self, campaigns: DataFrame, responses: DataFrame, fetches: DataFrame
    ) -> list[RefreshResult]:
        """Backfill with one delivery per calendar month, oldest first, each named after the month's first day."""
        inputs = [
            (campaigns, "submitted_at"),
            (responses, "requested_at"),
            (fetches, "fetched_at"),
        ]
        months = reduce(
            DataFrame.union,
            (df.select(month_start(F.col(time_col))) for df, time_col in inputs),
        )

        def refresh_month(first_day: date) -> RefreshResult:
            start, end = (
                F.add_months(F.lit(first_day), offset).cast("timestamp_ntz")
                for offset in (0, 1)
            )
            month_inputs = (
                df.where((F.col(time_col) >= start) & (F.col(time_col) < end))
                for df, time_col in inputs
            )
            return self.refresh(str(first_day), *month_inputs)

        # Safe to collect: one row per calendar month, regardless of input size.
        return [
            refresh_month(first_day)
            for (first_day,) in sorted(months.distinct().collect())
        ]

    def _stored(self, name: str, base_version: Version) -> DataFrame:
        return self.tables.read(name, self.tables.parts(name, base_version))

    def _keep_forms(self, campaigns: DataFrame, base_version: Version) -> list[str]:
        new_forms = campaigns.dropDuplicates(["campaign_id"]).join(
            self._stored("forms", base_version), "campaign_id", "left_anti"
        )
        return self.tables.write("forms", new_forms, base_version)

    def _keep_answers(self, responses: DataFrame, base_version: Version) -> list[str]:
        """Store the delivery's latest response per query, since earlier ones cannot affect the report."""
        log = Log.of_answers(responses)
        latest = log.last_of_all()
        if base_version.number:
            latest = latest.without(
                latest.pick(self._stored("answers", base_version).select("response_id"))
            )
        # The number of files written determines how many tasks parse the responses on each rerun.
        new_responses = latest.pick(log.entries, latest.spread)
        return self.tables.write(
            "answers",
            new_responses.withColumn("http_status", F.lit(HTTP_OK)),
            base_version,
        )

    def _keep_pages(self, fetches: DataFrame) -> DataFrame:
        """Eagerly parse the latest page per URL, since a later campaign may need it, and return the URLs."""
        log = Log.of_pages(fetches)
        return self.parsed.records(
            log.entries, log.last_of_all(), self.extraction
        ).select("fetched_url")

    def _rerun(
        self, batch: Campaigns, delivery: str, base_version: Version
    ) -> dict[str, list[str]]:
        """Recompute the given campaigns, then write the updated tables and the report changes."""
        affected_ids = batch.campaigns.select("campaign_id")
        report = materialize(batch.report(self.parsed.log(self.extraction)))
        queries = batch.searches.select("campaign_id", "query_text").union(
            batch.slug_lookups()
        )
        recomputed = {
            "needs": queries.union(
                batch.candidates.select("campaign_id", "fetched_url")
            ).toDF(*TABLES["needs"]),
            "report": report,
            "kpis": kpis(report, affected_ids, "campaign_id"),
        }
        tables = {
            name: self._stored(name, base_version)
            .join(affected_ids, "campaign_id", "left_anti")
            .unionByName(df)
            for name, df in recomputed.items()
        }
        previous_report = self._stored("report", base_version).join(
            affected_ids, "campaign_id", "left_semi"
        )
        tables["changes"] = diff_reports(previous_report, report).withColumn(
            "delivery", F.lit(delivery)
        )
        writes = (
            partial(self.tables.write, name, df, base_version)
            for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two reports, with ``change_kind``, new values and ``previous_engagement``."""
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(F.isnull(old), "added")
        .when(F.isnull(new), "removed")
        .otherwise("changed")
    )
    return (
        before.select(*_ROW_KEY, F.struct(*REPORT_SCHEMA).alias("old"))
        .join(
            after.select(*_ROW_KEY, F.struct(*REPORT_SCHEMA).alias("new")),
            list(_ROW_KEY),
            "full",
        )
        .where(~old.eqNullSafe(new))
        .select(
            *_ROW_KEY,
            change_kind.alias("change_kind"),
            "new.*",
            old["engagement"].alias("previous_engagement"),
        )
    )
