"""Date filters, report rows and KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.counts import COUNTS, engagement, zero_filled
from postlens.functions.dates import parse_local_date, parse_utc_timestamp
from postlens.operators.ordering import OrderedGroups
from postlens.schemas import REPORT_SCHEMA, Schema

KPI_SUMS = ("posts", *COUNTS, "engagement")
_TOTALLED = ("posts", *COUNTS)
_AVERAGED = ("likes", "comments", "engagement")
KPIS: Schema = {f"total_{name}": "bigint" for name in _TOTALLED} | {
    f"avg_{name}": "double" for name in _AVERAGED
}

# Sentinel epoch days before and after any date that Spark can represent.
_DAWN, _DUSK = -(2**32), 2**32


def out_of_range(day: Column, start: Column, end: Column) -> Column:
    """Return whether ``day`` is outside the inclusive range. Null bounds are unbounded; a null day gives false."""
    return F.coalesce((day < start) | (day > end), F.lit(False))


def to_report_rows(posts: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` followed by the report columns, with dates in UTC and null counts as 0."""
    report_cols = {
        **zero_filled(*COUNTS),
        "engagement": engagement(),
        "date_published": parse_utc_timestamp(F.col("date_published")),
    }
    return posts.withColumns(report_cols).select(*leading_cols, *REPORT_SCHEMA)


def kpis(posts: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Compute post totals and averages per group. Groups without posts get zero totals and null averages.

    Averages are rounded half-even to one decimal place. Null counts are treated as 0.
    """
    sums = posts.groupBy(key).agg(
        *(F.try_sum(amount).alias(name) for name, amount in kpi_contributions().items())
    )
    return kpis_from_sums(sums, groups, key)


def kpi_contributions() -> dict[str, Column]:
    """Return expressions for a single post's contribution to each of the ``KPI_SUMS``."""
    return {"posts": F.lit(1), **zero_filled(*COUNTS), "engagement": engagement()}


def kpis_from_sums(sums: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Compute the same metrics as ``kpis`` from the pre-aggregated ``KPI_SUMS`` of groups that have posts."""

    def total(name: str) -> Column:
        return (
            F.when(F.isnull("posts"), 0).otherwise(F.col(name)).alias(f"total_{name}")
        )

    def average(name: str) -> Column:
        return (F.rint(F.col(name) / F.col("posts") * 10) / 10).alias(f"avg_{name}")

    all_group_sums = groups.select(key).join(sums, key, "left")
    return all_group_sums.select(key, *map(total, _TOTALLED), *map(average, _AVERAGED))


def date_range_coverage(campaigns: DataFrame, posts: DataFrame) -> DataFrame:
    """Count the posts each campaign's date range includes and excludes, and sum the included posts' engagement.

    Daily post totals are unioned with the campaign boundaries into a single timeline. Each range is then
    the difference of two running totals, which avoids a range join between campaigns and posts.
    """
    daily_totals = posts.groupBy(
        F.unix_date(parse_local_date(F.col("date_published"))).alias("day")
    ).agg(F.count("*").alias("posts"), F.try_sum(engagement()).alias("engagement"))
    start = F.coalesce(F.unix_date("start_date"), F.lit(_DAWN + 1))
    end = F.coalesce(F.unix_date("end_date"), F.lit(_DUSK))
    boundaries = {
        "undated": F.lit(_DAWN),
        "before": start - 1,
        "through": F.greatest(end, start - 1),
        "all": F.lit(_DUSK),
    }
    boundary_map = F.create_map(
        *(part for name, day in boundaries.items() for part in (F.lit(name), day))
    )
    timeline = daily_totals.withColumn(
        "day", F.coalesce("day", F.lit(_DAWN))
    ).unionByName(
        campaigns.select("campaign_id", F.explode(boundary_map).alias("mark", "day")),
        allowMissingColumns=True,
    )
    # Daily totals have a null campaign_id, so they sort before the boundary rows for the same day.
    cumulative = OrderedGroups.of(timeline, [], ["day", "campaign_id"]).running_totals(
        posts_so_far=F.col("posts"), engagement_so_far=F.col("engagement")
    )

    def total_at(boundary: str, total_col: str = "posts_so_far") -> Column:
        return F.max(F.when(F.col("mark") == boundary, F.col(total_col)))

    undated, before_start, through_end = (
        total_at(name, "engagement_so_far") for name in ("undated", "before", "through")
    )
    return (
        cumulative.rows()
        .where(F.isnotnull("mark"))
        .groupBy("campaign_id")
        .agg(
            (total_at("through") - total_at("before")).alias("dated_rows"),
            total_at("undated").alias("undated_rows"),
            (
                total_at("all")
                - total_at("through")
                + total_at("before")
                - total_at("undated")
            ).alias("rejected_rows"),
            F.try_add(F.try_subtract(through_end, before_start), undated).alias(
                "engagement"
            ),
        )
    )
