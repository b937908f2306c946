"""Streaming jobs over the fetch log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postlens.filesystem import Location
from postlens.operators.extraction import parse_pages
from postlens.operators.fetching import fetch_outcome
from postlens.operators.logs import has_page_body
from postlens.schemas import POST_SCHEMA, Schema, conform_to_schema, to_ddl
from postlens.scratch import materialize
from postlens.sources.keyed import KeyedTable, RunExport
from postlens.sources.tables import empty_table
from postlens.streaming.job import StreamJob, TableUpdateJob, deduplicate_stream

HTTP_TOO_MANY_REQUESTS = 429
SESSION_GAP = timedelta(minutes=15)


class ParseFetches(StreamJob):
    """Parse fetched pages and append the deduplicated fetches to a table partitioned by outcome."""

    SCHEMA: Schema = {
        "fetch_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        **POST_SCHEMA,
        "outcome": "string",
    }

    def changes(self, fetches: DataFrame) -> DataFrame:
        classified = fetches.withColumns(
            {"outcome": fetch_outcome(), "html": F.when(has_page_body(), F.col("html"))}
        )
        records = parse_pages(classified).withColumn(
            "url", F.when(F.col("outcome") == "parsed", F.col("url"))
        )
        return deduplicate_stream(conform_to_schema(records, self.SCHEMA), "fetch_id")

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        return (
            changes.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", f"{self.folder}/fetches")
        )

    def result(self) -> DataFrame:
        table = Location(self.spark, f"{self.folder}/fetches")
        return (
            self.spark.read.schema(to_ddl(self.SCHEMA)).parquet(table.path)
            if table.exists()
            else empty_table(self.spark, self.SCHEMA)
        )

    def records(self) -> DataFrame:
        """Return the post records from successfully parsed pages."""
        return (
            self.result()
            .where(F.col("outcome") == "parsed")
            .select("fetch_id", "fetched_at", *POST_SCHEMA)
        )

    def quarantine(self) -> DataFrame:
        """Return the failed fetches with their outcomes."""
        failed = self.result().where(F.col("outcome") != "parsed")
        return failed.select(
            "fetch_id", "fetched_url", "fetched_at", "http_status", "outcome"
        )


class FetchHealth(TableUpdateJob):
    """Maintain hourly counts of successful and failed fetches."""

    COUNTS = ("attempts", "pages", "throttled", "no_answer")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = {
            "hour_start": "timestamp_ntz",
            **dict.fromkeys([*self.COUNTS, "other_failures"], "bigint"),
            "failure_rate": "double",
        }
        self.hours = KeyedTable(spark, f"{folder}/hours", schema, ["hour_start"])

    def changes(self, fetches: DataFrame) -> DataFrame:
        hourly = (
            _deduplicate_fetches(fetches, "http_status")
            .groupBy(F.window("fetched_at", "1 hour"))
            .agg(
                F.count("*").alias("attempts"),
                F.count_if("is_page").alias("pages"),
                F.count_if(F.col("http_status") == HTTP_TOO_MANY_REQUESTS).alias(
                    "throttled"
                ),
                F.count_if(F.isnull("http_status")).alias("no_answer"),
            )
        )
        failures = F.col("attempts") - F.col("pages")
        return hourly.select(
            F.col("window.start").alias("hour_start"),
            *self.COUNTS,
            (failures - F.col("throttled") - F.col("no_answer")).alias(
                "other_failures"
            ),
            (failures / F.col("attempts")).alias("failure_rate"),
        )

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        self.hours.put(changes)

    def result(self) -> DataFrame:
        return self.hours.read()


class RetrySessions(TableUpdateJob):
    """Sessionize fetch attempts per URL, ending a session after more than ``gap`` of inactivity.

    The stream aggregates per URL and tumbling window (slot) of length ``gap``. Attempts within a slot
    always share a session, so sessions can be derived from the slots alone, and even a hot key has at
    most one state row per slot. Each micro-batch publishes the sessions of the URLs it contains.
    """

    SLOT: Schema = {
        "fetched_url": "string",
        "slot_start": "timestamp_ntz",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "attempts": "bigint",
        "pages": "bigint",
        "first_page_at": "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        self.slots = KeyedTable(
            spark, f"{folder}/slots", self.SLOT, ["fetched_url", "slot_start"]
        )
        session_schema = {
            name: dtype for name, dtype in self.SLOT.items() if name != "slot_start"
        }
        self.sessions = RunExport(
            spark, f"{folder}/sessions", session_schema, ["fetched_url"], ["started_at"]
        )

    def changes(self, fetches: DataFrame) -> DataFrame:
        slot = F.window("fetched_at", f"{self.gap.total_seconds()} seconds")
        totals = (
            _deduplicate_fetches(fetches, "fetched_url")
            .groupBy("fetched_url", slot)
            .agg(
                F.min("fetched_at").alias("started_at"),
                F.max("fetched_at").alias("ended_at"),
                F.count("*").alias("attempts"),
                F.count_if("is_page").alias("pages"),
                F.min(F.when(F.col("is_page"), F.col("fetched_at"))).alias(
                    "first_page_at"
                ),
            )
        )
        return totals.withColumn("slot_start", F.col("window.start")).select(*self.SLOT)

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        self.slots.put(changes)
        self.sessions.put(materialize(self._join_slots(self.slots.read_for(changes))))

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _join_slots(self, slots: DataFrame) -> DataFrame:
        url_window = Window.partitionBy("fetched_url").orderBy("slot_start")
        exceeds_gap = F.col("started_at") - F.lag("ended_at").over(url_window) > F.lit(
            self.gap
        )
        return (
            slots.withColumn("after_pause", exceeds_gap)
            .withColumn("session", F.count_if("after_pause").over(url_window))
            .groupBy("fetched_url", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("attempts").alias("attempts"),
                F.sum("pages").alias("pages"),
                F.min("first_page_at").alias("first_page_at"),
            )
            .drop("session")
        )


def _deduplicate_fetches(fetches: DataFrame, *columns: str) -> DataFrame:
    """Drop the HTML and deduplicate fetches by ``fetch_id``."""
    projected = fetches.select(
        "fetch_id", "fetched_at", has_page_body().alias("is_page"), *columns
    )
    return deduplicate_stream(projected, "fetch_id")
