"""Track changes between consecutive snapshots of each post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.counts import engagement
from postlens.functions.dates import seconds_between
from postlens.operators.latest import RECORD_ORDER
from postlens.operators.ordering import OrderedGroups


def engagement_growth(records: DataFrame) -> DataFrame:
    """Compute the total and hourly engagement gain between consecutive snapshots of each post."""
    snapshots = records.where(F.isnotnull("url")).select(
        "record_id", "url", "parsed_at", engagement().alias("engagement")
    )
    ordered = OrderedGroups.of(snapshots.distinct(), ["url"], RECORD_ORDER)
    gain = F.try_subtract("engagement", "before.engagement")
    hours = seconds_between(F.col("before.parsed_at"), F.col("parsed_at")) / 3600
    return (
        ordered.previous("before", F.struct("parsed_at", "engagement"))
        .rows()
        .select(
            *snapshots.columns,
            gain.alias("gain"),
            hours.alias("hours"),
            F.try_divide(gain, hours).alias("gain_per_hour"),
        )
    )


def content_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of consecutive snapshots with the same title and content.

    Snapshots carry a hash instead of their text during the sort; the text is joined back at the end.
    """
    with_content = records.where(F.isnotnull("url") & F.isnotnull("content"))
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("title", "content")), 256))
    snapshots = with_content.select(
        "url", *RECORD_ORDER, content_hash.alias("wording")
    ).distinct()
    is_edit = ~F.equal_null("wording", "before")
    versioned = (
        OrderedGroups.of(snapshots, ["url"], RECORD_ORDER)
        .previous("before", F.col("wording"))
        .running_totals(version=is_edit.cast("int"))
        .rows()
    )
    # Each snapshot counts towards its own version; an edit also sets valid_to on the previous version.
    version = F.col("version").cast("int")
    affected_versions = F.array_compact(
        F.array(version, F.when(is_edit & (version > 1), version - 1))
    )
    is_own_version = F.col("version_no") == F.col("version")
    versions = (
        versioned.withColumn("version_no", F.explode(affected_versions))
        .groupBy("url", "version_no")
        .agg(
            F.min(F.when(is_own_version, F.col("record_id"))).alias("record_id"),
            F.count_if(is_own_version).alias("records"),
            F.min("parsed_at").alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("parsed_at"))).alias("valid_to"),
        )
    )
    texts = with_content.select("record_id", "title", "content").dropDuplicates(
        ["record_id"]
    )
    return versions.join(texts, "record_id").select(
        "url", "version_no", "title", "content", "records", "valid_from", "valid_to"
    )
