"""Streaming jobs over post records and saved pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.filesystem import Location
from postlens.functions.counts import COUNTS, engagement
from postlens.operators.companies import EVIDENCE_COLUMNS, match_companies
from postlens.operators.latest import RECORD_ORDER, get_latest_per_key
from postlens.operators.merging import aggregate_patches
from postlens.operators.reporting import KPI_SUMS, kpi_contributions, kpis_from_sums
from postlens.plans.folder_ingest import saved_page_records
from postlens.schemas import POST_SCHEMA, Schema, conform_to_schema, to_ddl
from postlens.scratch import materialize
from postlens.sources.folders import LISTING, PAGE_SUFFIX, Folder
from postlens.sources.keyed import KeyedTable
from postlens.sources.stores import MasterStore, RecordStore, storage_key
from postlens.sources.tables import file_stream, escape_glob_path
from postlens.sources.versions import IdempotencyKey, VersionedTable
from postlens.streaming.job import TableUpdateJob

ALERT_THRESHOLDS = (100, 1_000, 10_000)


class MasterUpsert(TableUpdateJob):
    """Upsert records into the master table, allowing for out-of-order arrival.

    The state holds one patch per URL, aggregated over all its records so far, so a late record sets
    only the columns that no newer record has supplied.
    """

    def __init__(self, spark: SparkSession, folder: str, master: MasterStore):
        super().__init__(spark, folder)
        self.master = master

    def changes(self, records: DataFrame) -> DataFrame:
        return aggregate_patches(records)

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.master.merge(
            changes,
            IdempotencyKey(f"stream/{query_id}", batch_id),
            changes_only=True,
            unordered=True,
        )

    def result(self) -> DataFrame:
        return self.master.read()


class FolderWatch(TableUpdateJob):
    """Maintain each post's file count and the record from its most recently saved file."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = {**POST_SCHEMA, "modified_at": "timestamp_ntz", "files_seen": "bigint"}
        self.store = RecordStore(spark, f"{folder}/records", schema)

    def changes(self, files: DataFrame) -> DataFrame:
        latest_record = F.max_by(
            F.struct(*POST_SCHEMA, "modified_at"),
            F.struct("modified_at", "source_file"),
        )
        return (
            saved_page_records(files)
            .groupBy(storage_key().alias("record_key"))
            .agg(latest_record.alias("newest"), F.count("*").alias("files_seen"))
            .select("record_key", "newest.*", "files_seen")
        )

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        self.store.put(changes)

    def result(self) -> DataFrame:
        return self.store.read()

    def catch_up_with_folder(self, path: str) -> DataFrame:
        """Ingest new page files from a filesystem directory and return the result.

        Their paths are appended to the ``arrivals`` table, which is the job's streaming source. Each file
        is read only once, so it should be fully written before it appears under its final name.
        """
        source = Folder(self.spark, path)
        arrivals = Location(self.spark, f"{self.folder}/arrivals")
        files = source.names(PAGE_SUFFIX)
        table_path = escape_glob_path(arrivals.path)
        ddl = f"{to_ddl(LISTING)}, load int"
        if arrivals.exists():
            files = files.join(
                self.spark.read.schema(ddl).parquet(table_path),
                "file_path",
                "left_anti",
            )
        new_files, loads = source.deal(source.describe(files))
        if not arrivals.exists() or not new_files.isEmpty():
            new_files.write.mode("append").parquet(arrivals.path)
        return self.catch_up(
            source.read_loads(
                file_stream(self.spark).schema(ddl).parquet(table_path), loads
            )
        )


class CompanyKpis(TableUpdateJob):
    """Maintain running totals per tracked company, using the latest record of each post.

    Only each post's counts and company IDs are stored. A record that matches no company is stored too,
    because it retracts the post from the companies that an older record matched. Each micro-batch updates
    the totals incrementally, adding its posts' current contributions and subtracting their previous ones.
    """

    CONTRIBUTION: Schema = {
        "url": "string",
        "parsed_at": "timestamp_ntz",
        "record_id": "bigint",
        "company_ids": "array<bigint>",
        **dict.fromkeys(COUNTS, "bigint"),
    }
    SUMS: Schema = {"company_id": "bigint", **dict.fromkeys(KPI_SUMS, "decimal(38)")}

    def __init__(self, spark: SparkSession, folder: str, companies: DataFrame):
        super().__init__(spark, folder)
        self.companies = companies
        self.contributions = KeyedTable(
            spark, f"{folder}/contributions", self.CONTRIBUTION, ["url"], RECORD_ORDER
        )
        self.sums = VersionedTable(spark, f"{folder}/sums", to_ddl(self.SUMS))
        self.tiles = VersionedTable(spark, f"{folder}/kpis")

    def changes(self, records: DataFrame) -> DataFrame:
        return records.where(F.isnotnull("url")).select(
            *EVIDENCE_COLUMNS, *RECORD_ORDER, *COUNTS
        )

    def condense(self, changes: DataFrame) -> DataFrame:
        return get_latest_per_key(changes, ["url"], RECORD_ORDER)

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        company_matches = (
            match_companies(changes, self.companies)
            .groupBy("url")
            .agg(F.collect_list("company_id").alias("company_ids"))
        )
        updates = materialize(
            conform_to_schema(
                changes.join(company_matches, "url", "left"), self.CONTRIBUTION
            )
        )
        # Update the sums first: the upsert overwrites the previous contributions needed for the delta.
        idempotency_key = IdempotencyKey("portion", batch_id)
        if not self.sums.current().includes(idempotency_key):
            self.sums.replace(self._sums_after(updates), idempotency_key)
        self.contributions.put(updates)
        self.tiles.replace(self._figures())

    def result(self) -> DataFrame:
        return self.tiles.read() if self.tiles.current().parts else self._figures()

    def _sums_after(self, updates: DataFrame) -> DataFrame:
        def to_deltas(posts: DataFrame, sign: int) -> DataFrame:
            amounts = (
                sign * amount.cast("decimal(20)")
                for amount in kpi_contributions().values()
            )
            return posts.select(F.explode("company_ids"), *amounts)

        previous = materialize(self.contributions.read_for(updates))
        latest = get_latest_per_key(
            previous.unionByName(updates), ["url"], RECORD_ORDER
        )
        sums_and_deltas = (
            self.sums.read().union(to_deltas(latest, 1)).union(to_deltas(previous, -1))
        )
        return sums_and_deltas.groupBy("company_id").agg(
            *(F.sum(name).alias(name) for name in KPI_SUMS)
        )

    def _figures(self) -> DataFrame:
        sums = self.sums.read().withColumns(
            {name: F.col(name).try_cast("bigint") for name in KPI_SUMS}
        )
        return kpis_from_sums(
            sums.where(F.col("posts") > 0), self.companies, "company_id"
        )


class EngagementAlerts(TableUpdateJob):
    """Maintain one alert per post and engagement threshold, for the earliest record that reached it."""

    ALERT: Schema = {
        "url": "string",
        "threshold": "bigint",
        "record_id": "bigint",
        "reached_at": "timestamp_ntz",
        "engagement": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Sequence[int] = ALERT_THRESHOLDS,
    ):
        super().__init__(spark, folder)
        self.thresholds = list(thresholds)
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", self.ALERT, ["url", "threshold"]
        )

    def changes(self, records: DataFrame) -> DataFrame:
        alert_fields = F.struct(
            F.col("parsed_at").alias("reached_at"),
            "record_id",
            engagement().alias("engagement"),
        )
        return (
            records.where(F.isnotnull("url"))
            .withColumn("threshold", F.explode(F.lit(self.thresholds)))
            .where(engagement() >= F.col("threshold"))
            .groupBy("url", "threshold")
            .agg(F.min(alert_fields).alias("earliest"))
            .select("url", "threshold", "earliest.*")
        )

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        self.alerts.put(changes)

    def result(self) -> DataFrame:
        return self.alerts.read()
