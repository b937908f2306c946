"""Persistent job outputs: the page archive, record store, run exports and master table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import non_empty
from postlens.functions.urls import archive_file, record_key
from postlens.operators.id_filter import IdFilter
from postlens.operators.joins import make_prefilter
from postlens.operators.latest import RECORD_ORDER, get_latest_per_key
from postlens.operators.logs import FETCH_ORDER
from postlens.operators.merging import (
    STAMPED_MASTER,
    STORED_MASTER,
    apply_patches,
    merge_key,
    with_shadowed_flag,
)
from postlens.operators.ordering import number_rows
from postlens.schemas import LOGGED_POST_SCHEMA, Schema, conform_to_schema
from postlens.scratch import materialize
from postlens.sources.buckets import BucketedTable
from postlens.sources.formats import (
    COMPRESSED_JSON_LINES,
    COMPRESSED_PARQUET,
    JSON_LINES,
)
from postlens.sources.hashing import SHARD_BYTES
from postlens.sources.keyed import KeyedTable, RunExport
from postlens.sources.versions import IdempotencyKey, Version

# A record imported from a file also keeps the file's raw text, since the fields are only a parsed view of it.
STORED_RECORD_SCHEMA: Schema = {**LOGGED_POST_SCHEMA, "record_json": "string"}

ARCHIVED_PAGE_SCHEMA: Schema = {
    "record_key": "string",
    "fetch_id": "bigint",
    "fetched_url": "string",
    "fetched_at": "timestamp_ntz",
    "source_file": "string",
    "html": "string",
}


class PageArchive(KeyedTable):
    """The latest raw HTML per record key, so that pages can be reparsed without refetching."""

    def __init__(self, spark: SparkSession, path: str, shard_bytes: int = SHARD_BYTES):
        super().__init__(
            spark,
            path,
            ARCHIVED_PAGE_SCHEMA,
            ["record_key"],
            FETCH_ORDER,
            COMPRESSED_PARQUET,
            shard_bytes,
        )

    def add(self, pages: DataFrame) -> None:
        """Archive fetched pages. Batches may arrive in any order; the latest fetch is always kept.

        The HTML is shuffled once: the same shuffle selects the latest fetch, drops duplicates and forms the shards.
        """
        url = F.col("fetched_url")
        keyed = pages.select(
            record_key(url).alias("record_key"), "fetched_url", *FETCH_ORDER, "html"
        )
        self.put(
            get_latest_per_key(keyed, self.keys, FETCH_ORDER).withColumn(
                "source_file", archive_file(url)
            )
        )

    def add_missing(
        self, pages: DataFrame, fetch_filter: IdFilter, urls: DataFrame
    ) -> None:
        """Archive the fetches in ``fetch_filter``, except those already stored for a ``fetched_url`` in ``urls``."""
        if self.versions.current().parts:
            keys = urls.select(record_key(F.col("fetched_url")).alias("record_key"))
            fetch_filter = fetch_filter.without(
                self.read_for(keys, lambda archived: archived.drop("html"))
            )
        for batch in fetch_filter.portions(pages):
            self.add(batch)


class RecordStore(KeyedTable):
    """One full JSON record per record key; a later write replaces the entire record."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Schema = STORED_RECORD_SCHEMA,
        shard_bytes: int = SHARD_BYTES,
    ):
        schema = {"record_key": "string", **fields}
        super().__init__(
            spark,
            path,
            schema,
            ["record_key"],
            file_format=COMPRESSED_JSON_LINES,
            shard_bytes=shard_bytes,
        )

    def json_of(self, key: str) -> str | None:
        """Return the record for a key as one line of JSON. An imported record matches its source file's JSON."""
        stored = self.get(key)
        fields_json = F.to_json(
            F.struct(*stored.drop("record_json").columns), dict(JSON_LINES.options)
        )
        raw_json = (
            F.regexp_replace("record_json", r"[\r\n]\s*", "")
            if "record_json" in self.schema
            else F.lit(None)
        )
        row = stored.select(F.coalesce(raw_json, fields_json)).first()
        return row and row[0]

    def add(self, records: DataFrame, order: Sequence[str] = RECORD_ORDER) -> None:
        """Upsert the keyword and folder records that have a storage key, keeping the latest per key by ``order``."""
        keyed = records.withColumn("record_key", storage_key()).where(
            F.isnotnull("record_key")
        )
        self.put(get_latest_per_key(keyed, self.keys, order))


def storage_key() -> Column:
    """Derive a record's key from the requested URL or, for a saved file, from its own URL or file name."""
    writer = F.col("writer")
    key_source = F.when(writer == "keyword", F.col("fetched_url")).when(
        writer == "folder", F.coalesce(non_empty(F.col("url")), "source_file")
    )
    return record_key(non_empty(key_source))


class CombinedJson(RunExport):
    """Each batch's complete records as JSON, numbered by ``seq`` in processing order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            {"seq": "bigint", **LOGGED_POST_SCHEMA},
            ["batch_id"],
            ["seq"],
            JSON_LINES,
        )

    def add(self, records: DataFrame) -> None:
        """Export the batches that occur in ``records``, replacing their earlier exports."""
        seq_numbers = number_rows(
            records.select(*self.keys, *RECORD_ORDER).distinct(),
            self.keys,
            RECORD_ORDER,
            "seq",
        )
        self.put(
            records.dropDuplicates(["record_id"]).join(
                seq_numbers.select("record_id", "seq"), "record_id", "left"
            )
        )


@dataclass(frozen=True)
class Draft:
    """A written but unpublished ``version`` of the master, with a ``redo`` callback to rebuild it on a newer base."""

    base: Version
    version: Version
    redo: Callable[[], "Draft"]
    step: IdempotencyKey | None = None

    @property
    def number(self) -> int:
        return self.version.number


class MasterStore:
    """The master table, published atomically after each merge.

    Rows are bucketed by URL, and a merge reads and writes only the buckets that its records affect.
    Any number of jobs may merge at once: optimistic concurrency makes them serializable without locks.

    Until the first merge it holds the ``initial`` rows, conformed to the full schema, or is empty. A master
    that exists but cannot be read fails the job: it is never treated as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame | None = None,
        bucket_bytes: int = SHARD_BYTES,
    ):
        # Distribute rows that no merge can match evenly, so that a heavily duplicated URL does not skew a bucket.
        lookup_key = F.when(
            ~F.col("shadowed").eqNullSafe(True), merge_key("last_record_id")
        )
        bucket_key = F.coalesce(lookup_key, F.col("row_no").cast("string"))
        self.buckets = BucketedTable(
            spark,
            path,
            STAMPED_MASTER,
            bucket_key,
            "row_no",
            bucket_bytes,
            with_shadowed_flag,
        )
        self.versions = self.buckets.versions
        self.initial = initial

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. Row order is defined by ``row_no``."""
        version = version or self._current()
        return self._stamped(version, version.parts).select(*STORED_MASTER)

    def read_for(self, requests: DataFrame) -> DataFrame:
        """Return the first row (the merge target) for each ``url`` in ``requests``, reading only their buckets."""
        version = self._current()
        df = self._stamped(
            version, self.buckets.holding(version, requests.select(merge_key()))
        )
        matches_by_url = df.join(
            requests.select("url").distinct(), "url", "left_semi"
        ).groupBy("url")
        return matches_by_url.agg(
            F.min_by(F.struct(*STORED_MASTER), "row_no").alias("first")
        ).select("first.*")

    def count(self) -> int:
        """Return the row count. Every merge updates it in the version metadata, so no bucket is scanned."""
        version = self._current()
        return (
            version.facts["row_count"]
            if "row_count" in version.facts
            else self.read(version).count()
        )

    def includes(self, step: IdempotencyKey) -> bool:
        """Return whether the step's merge has been published."""
        return self.versions.current().includes(step)

    def draft(
        self,
        patches: DataFrame,
        step: IdempotencyKey | None = None,
        changes_only: bool = False,
        unordered: bool = False,
        **notes: object,
    ) -> Draft:
        """Write the patched buckets without publishing them. The version's notes count the rows added and updated.

        Use ``changes_only`` for frequent merges that each touch many buckets. Only the changed rows are then
        shuffled and written, as deltas that are merged on read until enough accumulate for compaction.
        For ``unordered``, see ``apply_patches``.
        """
        base = self._current()
        affected = base.parts
        as_delta = changes_only and base.number > 0
        if self.buckets.is_divided(base):
            patches = materialize(patches)
            lookup_patches = (
                patches if unordered else patches.where(F.isnotnull("post.url"))
            )
            affected = self.buckets.holding(base, lookup_patches.select("identity"))

        df = self._stamped(base, affected)
        stored_max = base.facts.get("last_row_no")
        last_row_no = (
            df.select(F.zeroifnull(F.max("row_no"))).scalar()
            if stored_max is None
            else F.lit(stored_max)
        )
        if as_delta:
            candidates = materialize(
                self.buckets.read(base, affected, _build_merge_prefilter(patches))
            )
            patched = apply_patches(candidates, patches, last_row_no, unordered).where(
                F.isnotnull("effect")
            )
        else:
            patched = apply_patches(df, patches, last_row_no, unordered)

        metrics = {
            f"rows_{name}": F.count_if(F.col("effect") == name)
            for name in ("added", "updated")
        }
        replaced = [] if as_delta else affected
        written, counts = self.buckets.draft(
            patched, base, replaced, as_delta, step, **metrics, **_master_stats_exprs()
        )
        stats = {name: counts.pop(name) for name in _master_stats_exprs()}
        if replaced != base.parts:
            stats = {
                name: base.facts[name] + counts["rows_added"]
                for name in stats
                if name in base.facts
            }
        version = replace(
            written, notes={**notes, **counts}, facts=written.facts | stats
        )
        return Draft(
            base,
            version,
            partial(self.draft, patches, step, changes_only, unordered, **notes),
            step,
        )

    def publish(self, draft: Draft) -> Version:
        """Publish a draft as the current master and return the resulting version.

        If another job has published since the draft's base, the draft is rebuilt on the new version until it
        succeeds. At least one job succeeds per round. A draft whose step is already finished is discarded.
        """
        while not (draft.step and draft.base.includes(draft.step)):
            if self.versions.publish_or_discard(draft.version):
                return draft.version
            draft = draft.redo()
        self.versions.discard(draft.version)
        return draft.base

    def merge(
        self, patches: DataFrame, step: IdempotencyKey | None = None, **options: object
    ) -> None:
        """Write and publish a draft with the given options, unless the step has already been merged."""
        if step is None or not self.includes(step):
            self.publish(self.draft(patches, step, **options))
            self.buckets.fold()

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Atomically overwrite the master with the result of applying ``transform`` to its rows."""
        self.publish(
            self._draft_whole(lambda base: transform(self._stamped(base, base.parts)))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the master with rows that each have a unique ``row_no``. The old data need not be readable."""
        self.publish(self._draft_whole(lambda _: df))

    def is_compact(self) -> bool:
        """Return whether the current version has no deltas, and so no superseded rows."""
        return not self.buckets.changes(self.versions.current())

    def compact(self) -> None:
        """Rewrite the master without the rows superseded by deltas, unless it is already compact."""
        if not self.is_compact():
            self.rewrite(lambda df: df)

    def _draft_whole(self, build_rows: Callable[[Version], DataFrame]) -> Draft:
        base = self._current()
        df = with_shadowed_flag(conform_to_schema(build_rows(base), STAMPED_MASTER))
        written, stats = self.buckets.draft(
            df, base, base.parts, **_master_stats_exprs()
        )
        return Draft(
            base,
            replace(written, facts=written.facts | stats),
            partial(self._draft_whole, build_rows),
        )

    def _current(self) -> Version:
        version = self.versions.current()
        if not version.number and self.versions.holds_other_files():
            raise ValueError(
                f"{self.versions.folder.path} exists but is not a master store"
            )
        return version

    def _stamped(self, version: Version, folders: list[str]) -> DataFrame:
        """Read the given folders of a version with all stored columns."""
        if not version.number and self.initial is not None:
            return conform_to_schema(self.initial, STAMPED_MASTER)
        return self.buckets.read(version, folders)


def _master_stats_exprs() -> dict[str, Column]:
    """Return aggregates for the table-level statistics stored in a version. An inserted row increments each by one."""
    return {"row_count": F.count("*"), "last_row_no": F.zeroifnull(F.max("row_no"))}


def _build_merge_prefilter(patches: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps the rows the patches can match, plus a few false positives."""
    key_prefilter = make_prefilter(patches, "identity")
    return lambda df: key_prefilter(
        df.withColumn("identity", merge_key("last_record_id"))
    ).drop("identity")
