"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_ORDER = ("parsed_at", "record_id")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each key.

    Partial aggregation means each task shuffles only one row per key, regardless of skew.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_newest")
    )
    return latest.select(
        *(name if name in keys else f"_newest.{name}" for name in df.columns)
    )


def current_posts(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``url`` and the given columns from the most recently parsed record for each post."""
    output_columns = list(dict.fromkeys(["url", *columns]))
    records_with_url = records.where(F.isnotnull("url")).select(
        *dict.fromkeys([*output_columns, *RECORD_ORDER])
    )
    return get_latest_per_key(records_with_url, ["url"], RECORD_ORDER).select(
        *output_columns
    )
