"""Streaming jobs that link search results to fetches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import seconds_between
from postlens.operators.logs import FETCH_ORDER, RESPONSE_ORDER, has_page_body
from postlens.operators.ordering import as_of_join
from postlens.operators.search import extract_post_links
from postlens.schemas import Schema
from postlens.scratch import materialize
from postlens.site import DEFAULT_SITE, Site
from postlens.sources.keyed import KeyedTable
from postlens.sources.versions import IdempotencyKey, VersionedTable
from postlens.streaming.job import TableUpdateJob, deduplicate_stream

FETCH_DEADLINE = timedelta(hours=1)


class NewCandidates(TableUpdateJob):
    """Queue each post URL for fetching once, and track which search found it first."""

    CANDIDATE: Schema = {
        "url": "string",
        "first_seen_at": "timestamp_ntz",
        "first_response_id": "bigint",
        "first_query": "string",
        "responses": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str, site: Site = DEFAULT_SITE):
        super().__init__(spark, folder)
        self.site = site
        self.candidates = KeyedTable(
            spark, f"{folder}/candidates", self.CANDIDATE, ["url"]
        )
        self.deliveries = VersionedTable(
            spark, f"{folder}/fetch_queue", "url string, delivery bigint"
        )

    def changes(self, responses: DataFrame) -> DataFrame:
        unique_responses = deduplicate_stream(
            extract_post_links(responses, self.site), "response_id"
        )
        # Spark fixes current_timestamp() per micro-batch, even on replay. A URL is therefore new
        # if and only if all its search hits so far have the same batch timestamp.
        hits = unique_responses.withColumns(
            {"url": F.explode("links"), "portion_time": F.current_timestamp()}
        )
        first_hit = F.min(F.struct(*RESPONSE_ORDER, "query_text"))
        return hits.groupBy("url").agg(
            first_hit["requested_at"].alias("first_seen_at"),
            first_hit["response_id"].alias("first_response_id"),
            first_hit["query_text"].alias("first_query"),
            F.count("*").alias("responses"),
            (F.min("portion_time") == F.max("portion_time")).alias("is_new"),
        )

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        self.candidates.put(changes)
        idempotency_key = IdempotencyKey("portion", batch_id)
        if not self.deliveries.current().includes(idempotency_key):
            delivery = F.lit(batch_id + 1).cast("bigint").alias("delivery")
            self.deliveries.append(
                changes.where("is_new").select("url", delivery), idempotency_key
            )

    def result(self) -> DataFrame:
        return self.candidates.read()

    def fetch_queue(self, after_delivery: int = 0) -> DataFrame:
        """Return URLs queued after ``after_delivery``, with the ``delivery`` offset a fetcher can resume from."""
        return self.deliveries.read().where(F.col("delivery") > after_delivery)


class SearchToFetch(TableUpdateJob):
    """Match each search hit to the first page fetched for its URL within ``deadline``.

    A stream-stream outer join would need a watermark and so drop late rows. Instead, each micro-batch
    reprocesses the stored hits that its pages could match, joining them to the pages in that time range.
    """

    PAGE: Schema = {
        "fetched_at": "timestamp_ntz",
        "fetch_id": "bigint",
        "link": "string",
    }
    MATCH: Schema = {
        "response_id": "bigint",
        "link": "string",
        "requested_at": "timestamp_ntz",
        "fetch_id": "bigint",
        "wait_seconds": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        site: Site = DEFAULT_SITE,
        deadline: timedelta = FETCH_DEADLINE,
    ):
        super().__init__(spark, folder)
        self.site = site
        self.deadline = deadline
        # The timestamp is the leading key column, so files are sorted by time and range scans are cheap.
        self.pages = KeyedTable(spark, f"{folder}/pages", self.PAGE, FETCH_ORDER)
        self.matches = KeyedTable(
            spark, f"{folder}/matches", self.MATCH, [*RESPONSE_ORDER, "link"]
        )

    def changes(self, responses: DataFrame, fetches: DataFrame) -> DataFrame:
        hits = extract_post_links(responses, self.site).select(
            *RESPONSE_ORDER, F.explode("links").alias("link")
        )
        pages = fetches.where(has_page_body()).select(
            *FETCH_ORDER, F.col("fetched_url").alias("link")
        )
        return hits.unionByName(pages, allowMissingColumns=True)

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        new_pages = changes.where(F.isnotnull("fetch_id")).select(*self.PAGE).distinct()
        self.pages.put(new_pages)

        deadline = F.lit(self.deadline)
        event_time = F.coalesce("fetched_at", "requested_at")
        since = changes.select(F.min(event_time) - deadline).scalar()
        until = changes.select(F.max(event_time)).scalar()
        affected_hits = self.matches.read().where(
            F.col("requested_at").between(since, until)
        )
        affected_hits = affected_hits.join(
            materialize(new_pages.select("link").distinct()), "link", "left_semi"
        )
        new_hits = changes.where(F.isnotnull("response_id"))
        hits = (
            new_hits.select(*self.matches.keys)
            .union(affected_hits.select(*self.matches.keys))
            .distinct()
        )
        pages = self.pages.read().where(
            F.col("fetched_at").between(since, until + deadline)
        )

        next_fetches = as_of_join(
            hits, pages, "link", "requested_at", FETCH_ORDER, forward=True
        )
        wait_seconds = seconds_between(F.col("requested_at"), F.col("fetched_at"))
        is_on_time = wait_seconds <= self.deadline.total_seconds()
        self.matches.put(
            next_fetches.withColumns(
                {
                    "fetch_id": F.when(is_on_time, F.col("fetch_id")),
                    "wait_seconds": F.when(is_on_time, wait_seconds),
                }
            )
        )

    def result(self) -> DataFrame:
        return self.matches.read()
