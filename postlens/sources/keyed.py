"""Output tables that support incremental upserts and lookups by key."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlens.operators.joins import lookup_join, prefilter, make_prefilter
from postlens.operators.latest import get_latest_per_key
from postlens.schemas import Schema, conform_to_schema, to_ddl
from postlens.scratch import materialize
from postlens.sources.formats import JSON_LINES, PARQUET, FileFormat
from postlens.sources.hashing import SHARD_BYTES, required_hash_bits, hash_prefix
from postlens.sources.versions import Version, VersionedTable, get_part_name

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BucketLayout:
    """Maps a key to a bucket ID in a part: its shuffle partition out of ``slots``, then ``bits`` of hash prefix."""

    slots: int
    bits: int = 0

    def of(self, keys: Sequence[str]) -> Column:
        slot = F.pmod(F.hash(*keys), F.lit(self.slots)).cast("bigint")
        return F.shiftleft(slot, self.bits) + hash_prefix(self.bits, *keys)


class KeyedTable:
    """A merge-on-read table with one row per key: the greatest by ``order``, with ties going to the latest write.

    An upsert writes only the incoming rows, as a new part; rows are deduplicated on read. Regardless of its
    size, a part is split into shards of at most about ``shard_bytes``, and the version file records each
    shard's range of bucket IDs. A lookup opens only the shards that may contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        order: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        shard_bytes: int = SHARD_BYTES,
    ):
        self.versions = VersionedTable(spark, path, to_ddl(schema), file_format)
        self.schema = schema
        self.keys = keys
        self.order = order
        self.shard_bytes = shard_bytes

    def put(self, df: DataFrame) -> None:
        """Upsert rows, leaving other keys unchanged. The input must not contain conflicting rows for a key.

        If a concurrent writer publishes first, the write is retried on the new version.
        """
        while not self._publish(df, base := self.versions.current(), base.parts):
            continue
        retained_parts, parts_to_compact = self.versions.split_for_folding(
            current := self.versions.current()
        )
        if parts_to_compact:
            self._publish(self._folded(parts_to_compact), current, retained_parts)

    def put_changed(self, df: DataFrame) -> None:
        """Upsert only the rows that would change the table, and skip the write if there are none.

        Rows are compared by digest, so only changed rows are shuffled. The input is read several times.
        """
        if not self.versions.current().parts:
            return self.put(df)

        def compute_digests(source_df: DataFrame) -> DataFrame:
            digest = F.sha2(
                F.to_json(F.struct(*self.schema), dict(JSON_LINES.options)), 256
            ).alias("digest")
            summary = F.struct(F.struct(*self.order).alias("turn"), digest)
            return source_df.select(*self.keys, *self.order, summary.alias("_new"))

        old, new = F.col("_old"), F.col("_new")
        stored = self.read_for(df, compute_digests).select(
            *self.keys, new.alias("_old")
        )
        joined = compute_digests(conform_to_schema(df, self.schema)).join(
            stored, [*self.keys], "left"
        )
        should_upsert = F.isnull(old) | (new["turn"] >= old["turn"]) & (
            new["digest"] != old["digest"]
        )
        changed_keys = materialize(joined.where(should_upsert).select(*self.keys))
        if not changed_keys.isEmpty():
            self.put(
                prefilter(df, changed_keys, self.keys[0]).join(
                    changed_keys, [*self.keys], "left_semi"
                )
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        while not self._publish(df, self.versions.current(), []):
            continue

    def is_compact(self) -> bool:
        """Return whether the current version has at most one part, and so no superseded rows."""
        return len(self.versions.current().parts) <= 1

    def compact(self) -> None:
        """Rewrite the table as a single part without superseded rows, unless it is already compact."""
        while len((base := self.versions.current()).parts) > 1:
            self._publish(self._folded(base.parts), base, [])

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._read(self.versions.current().parts)

    def read_for(
        self, requests: DataFrame, project: RowFilter = lambda df: df
    ) -> DataFrame:
        """Return the rows whose first key column matches a value in ``requests``.

        For a single-column key, at most one shard is opened per value and part. Very few unmatched rows are
        shuffled, and ``project`` can drop or shrink large columns before the shuffle.
        """
        key = self.keys[0]
        lookup_keys = conform_to_schema(requests, {key: self.schema[key]})
        folders = (
            self._shards_for(lookup_keys)
            if len(self.keys) == 1
            else self.versions.current().parts
        )
        key_prefilter = make_prefilter(lookup_keys, key)
        return self._read(folders, lambda df: project(key_prefilter(df))).join(
            lookup_keys.distinct(), key, "left_semi"
        )

    def get(self, *key: object) -> DataFrame:
        """Return the rows for one key, sorted by ``order``."""
        values = {
            name: F.lit(value).cast(self.schema[name])
            for name, value in zip(self.keys, key, strict=True)
        }
        matches_key = reduce(
            Column.__and__, (F.col(name) == value for name, value in values.items())
        )
        shards = self._shards_for(
            self.versions.spark.range(1, numPartitions=1).withColumns(values)
        )
        return self._read(shards, lambda df: df.where(matches_key)).orderBy(
            *self.keys, *self.order
        )

    def _shards_for(self, keys_df: DataFrame) -> list[str]:
        """Return the shard folders that may contain any of the keys. Only distinct bucket IDs are collected."""
        layouts = self.versions.current().facts.get("layouts", {})
        if not layouts:
            return []
        schemes = (
            BucketLayout(layout["slots"], layout.get("bits", 0))
            for layout in layouts.values()
        )
        ids_by_part = keys_df.agg(
            *(F.sort_array(F.collect_set(scheme.of(self.keys))) for scheme in schemes)
        ).first()
        return [
            f"{part}/shard={shard}"
            for (part, layout), bucket_ids in zip(layouts.items(), ids_by_part)
            for shard, (low, high) in layout["shards"].items()
            if bisect_left(bucket_ids, low) < bisect_right(bucket_ids, high)
        ]

    def _publish(self, df: DataFrame, base: Version, retained_parts: list[str]) -> bool:
        """Publish ``retained_parts`` followed by ``df`` as a new part. Return False if ``base`` is stale.

        Initially each task writes one shard from the adjacent shuffle partitions that Spark coalesced for it.
        Oversized shards are then split by hash prefix, which needs no shuffle as they are already sorted by it.
        """
        scheme = BucketLayout(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        partitioned = self._distribute(
            conform_to_schema(df, self.schema), scheme.of(self.keys)
        )
        draft, layout = self._draft(partitioned, base, scheme, F.spark_partition_id())
        size = (self.versions.folder / draft.parts[0]).size()
        if self._is_too_coarse(size, len(layout["shards"])):
            oversized = draft
            refined = replace(
                scheme, bits=required_hash_bits(size / scheme.slots, self.shard_bytes)
            )
            draft, layout = self._draft(
                self.versions.read(oversized), base, refined, refined.of(self.keys)
            )
            self.versions.discard(oversized)
        layouts = {part: base.facts["layouts"][part] for part in retained_parts} | {
            draft.parts[0]: layout
        }
        return self.versions.publish_or_discard(
            replace(draft, parts=list(layouts), facts={"layouts": layouts})
        )

    def _draft(
        self, df: DataFrame, base: Version, scheme: BucketLayout, shard: Column
    ) -> tuple[Version, dict]:
        """Write a part and return its draft and layout, including the min and max bucket ID of each ``shard``."""
        bucket = scheme.of(self.keys)
        observation = Observation()
        pairs = F.collect_set(F.array("shard", bucket)).alias("pairs")
        observed = df.withColumn("shard", shard).observe(observation, pairs)
        sorted_df = observed.sortWithinPartitions(
            "shard", bucket, F.xxhash64(*self.keys), *self.keys, *self.order
        )
        draft = self.versions.draft(sorted_df, base, "shard")
        ranges = {}
        for shard_id, bucket_id in sorted(map(tuple, observation.get["pairs"])):
            ranges.setdefault(shard_id, [bucket_id, bucket_id])[1] = bucket_id
        return draft, {"slots": scheme.slots, "bits": scheme.bits, "shards": ranges}

    def _is_too_coarse(self, size: int, num_shards: int) -> bool:
        return size > num_shards * self.shard_bytes

    def _distribute(self, df: DataFrame, slot: Column) -> DataFrame:
        """Hash-partition by key. Spark skips the shuffle if the input was just grouped by that key."""
        return df.repartition(*self.keys)

    def _read(
        self, folders: list[str], key_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        """Return the current rows of the given parts or shards, after ``key_filter`` has dropped entire keys."""
        folders_by_part: dict[str, list[str]] = {}
        for folder in folders:
            folders_by_part.setdefault(get_part_name(folder), []).append(folder)
        parts = [
            key_filter(self.versions.read(Version(parts=paths)))
            for paths in folders_by_part.values() or [[]]
        ]
        return merge_deltas(parts, self.keys, self._settle, self._rival_order())

    def _folded(self, parts: list[str]) -> DataFrame:
        """Return the same rows as ``_read`` for compaction, using one shuffle to both shard and deduplicate.

        There is no key skew, as a key occurs once per part. A null key never replaces the first part's row, and
        null keys in later parts are kept only if the table has no ``order``.
        """
        scans = enumerate(self.versions.read_parts(Version(parts=parts)))
        df = reduce(
            DataFrame.union,
            (scan.withColumn("part", F.lit(index)) for index, scan in scans),
        )
        null_key_delta = (F.col("part") > 0) & reduce(
            Column.__or__, map(F.isnull, self.keys)
        )
        partitioned = (
            (df.where(~null_key_delta) if self.order else df)
            .withColumn("_apart", null_key_delta)
            .repartition(*self.keys)
        )
        return get_latest_per_key(
            partitioned, [*self.keys, "_apart"], [*self.order, "part"]
        )

    def _rival_order(self) -> Sequence[str]:
        """Return the columns by which a stored row can take precedence over a later write."""
        return self.order

    def _settle(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, [*self.order, "part"])


class RunExport(KeyedTable):
    """A table with any number of rows per key, sorted by ``order``. Upserting a key replaces all its rows."""

    def _distribute(self, df: DataFrame, slot: Column) -> DataFrame:
        """Range-partition so that a large run is written by many tasks while its shards stay in order."""
        return df.repartitionByRange(slot, *self.keys, *self.order)

    def _is_too_coarse(self, size: int, num_shards: int) -> bool:
        """Never split by hash: it would break the sort order and cannot split a single run."""
        return False

    def _folded(self, parts: list[str]) -> DataFrame:
        """Read without repartitioning by key, which would send an entire large run to one task."""
        return self._read(parts)

    def _rival_order(self) -> Sequence[str]:
        return ()

    def _settle(self, df: DataFrame) -> DataFrame:
        latest_parts = df.groupBy(*self.keys).agg(F.max("part").alias("part"))
        return lookup_join(df, latest_parts, [*self.keys, "part"], "left_semi")


def merge_deltas(
    parts: Sequence[DataFrame],
    keys: Sequence[str],
    deduplicate: RowFilter,
    order: Sequence[str] = (),
) -> DataFrame:
    """Merge a large base part with the deltas that follow it.

    ``deduplicate`` takes rows tagged with a ``part`` index and returns those to keep. A delta replaces the
    base rows with the same key, unless one of them is greater by ``order``. The base part's other columns
    are read once, and are not shuffled as long as the deltas are small.
    """
    if len(parts) == 1:
        return parts[0]
    base, *deltas = (
        df.withColumn("part", F.lit(index)) for index, df in enumerate(parts)
    )
    changes = reduce(DataFrame.unionByName, deltas)
    replaced_keys = changes.select(*keys).distinct()
    upserts = deduplicate(changes)
    if order:
        candidates = changes.unionByName(
            lookup_join(base, replaced_keys, keys, "left_semi")
        )
        replaced_keys = (
            deduplicate(candidates.select(*keys, *order, "part"))
            .where(F.col("part") > 0)
            .select(*keys)
        )
        upserts = upserts.join(replaced_keys, list(keys), "left_semi")
    return (
        lookup_join(base, replaced_keys, keys, "left_anti")
        .unionByName(upserts)
        .select(*parts[0].columns)
    )
