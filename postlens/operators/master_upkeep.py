"""Data quality checks and compaction for the master table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.counts import COUNTS
from postlens.functions.dates import parse_local_date
from postlens.functions.json_values import Json, parse_document
from postlens.functions.text import is_blank
from postlens.functions.urls import activity_id
from postlens.operators.joins import with_group_totals
from postlens.session import configure
from postlens.site import Site


def with_issues(master: DataFrame, site: Site) -> DataFrame:
    """Add an ``issues`` array of data quality problems that could affect reports or later merges."""
    configure(master.sparkSession)
    url, date = F.col("url"), F.col("date_published")
    first_row_per_url = (
        master.groupBy("url")
        .agg(F.min("row_no").alias("row_no"))
        .select("row_no", F.lit(True).alias("first"))
    )
    checks = {
        "missing_url": is_blank(url),
        "repeated_url": ~is_blank(url) & F.isnull("first"),
        "not_post_url": ~is_blank(url) & ~site.is_post(url),
        "missing_author": is_blank(F.col("author")),
        "missing_content": is_blank(F.col("content")),
        "missing_date": is_blank(date),
        "bad_date": ~is_blank(date) & F.isnull(parse_local_date(date)),
        "negative_count": F.least(*COUNTS) < 0,
        "bad_images": ~Json.root(parse_document(F.col("images"))).is_array(),
    }
    issues = F.array_compact(
        F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    )
    return master.join(first_row_per_url, "row_no", "left").select(
        *master.columns, issues.alias("issues")
    )


def compact(master: DataFrame) -> DataFrame:
    """Merge rows that share an activity id into the first one, keeping the first non-empty texts and max counts."""

    def first_non_empty(name: str) -> Column:
        return F.min_by(name, F.when(F.col(name) != "", F.col("row_no"))).alias(name)

    compacted = (
        _with_post_identity(master)
        .groupBy("activity_id", "own_row")
        .agg(
            F.min("row_no").alias("row_no"),
            F.min_by("url", "row_no").alias("url"),
            F.count("*").alias("merged_rows"),
            *map(first_non_empty, ["title", "author", "date_published"]),
            *(F.max(name).alias(name) for name in COUNTS),
        )
    )
    return compacted.select("row_no", "activity_id", *compacted.columns[3:])


def map_to_surviving_rows(master: DataFrame) -> DataFrame:
    """Map each ``old_row_no`` to the ``row_no`` that ``compact`` merges it into."""
    keyed_rows = _with_post_identity(master).select(
        F.col("row_no").alias("old_row_no"),
        F.struct("activity_id", "own_row").alias("post"),
    )
    return with_group_totals(keyed_rows, "post", row_no=F.min("old_row_no")).drop(
        "post"
    )


def _with_post_identity(master: DataFrame) -> DataFrame:
    with_activity_id = master.withColumn("activity_id", activity_id(F.col("url")))
    return with_activity_id.withColumn(
        "own_row", F.when(F.isnull("activity_id"), F.col("row_no"))
    )
