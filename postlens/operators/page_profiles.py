"""Profile extraction results to detect changes in the site or the fetcher."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import jsonld
from postlens.functions.binding import let, with_column_once
from postlens.functions.dates import parse_local_date
from postlens.functions.json_values import (
    Json,
    to_json_array,
    flatten_json,
    parse_document,
    was_oversized,
)
from postlens.operators import extraction
from postlens.operators.extraction import FALLBACKS, post_fields, with_post_stages
from postlens.operators.logs import parse_distinct_pages, materialize_distinct_pages
from postlens.site import DEFAULT_SITE, Site

# Fields that can differ between standard and lenient extraction.
_EXTRACTION_DEPENDENT = ("url", "title", "description", "author", "images")


def compute_daily_coverage(fetches: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count pages per fetch date, in total and for each coverage check."""
    fields = post_fields(lenient=False)
    coverage_checks = {
        "with_jsonld": F.size("jsonld") > 0,
        "with_recovered": F.array_contains("jsonld.recovered", True),
        "with_posting": F.isnotnull("posting_pos"),
        "with_author": F.isnotnull(fields["author"]),
        "with_date": F.isnotnull(parse_local_date(F.col("raw_date"))),
        "likes_from_counter": F.col("likes_source") == "counter",
        "likes_from_text": F.col("likes_source") == "text",
        "not_post_url": ~site.is_post(F.coalesce(fields["url"], "fetched_url")),
    }
    pages = parse_distinct_pages(
        fetches,
        with_post_stages,
        F.col("fetched_at").cast("date").alias("fetch_day"),
        *(condition.alias(name) for name, condition in coverage_checks.items()),
    )
    daily_counts = pages.groupBy("fetch_day").agg(
        F.count("*").alias("pages"),
        *(F.count_if(name).alias(name) for name in coverage_checks),
    )
    return daily_counts.withColumn(
        "posting_share", F.col("with_posting") / F.col("pages")
    )


def get_field_sources(fetches: DataFrame) -> DataFrame:
    """Return each page's fields that have fallbacks, with the source used in ``<field>_source``."""
    columns = []
    for field, sources in {
        **FALLBACKS,
        "url": (*FALLBACKS["url"], "fetched_url"),
    }.items():
        selected_source = F.coalesce(
            *(F.when(F.isnotnull(source), source) for source in sources)
        )
        columns += [
            F.coalesce(*sources).alias(field),
            selected_source.alias(f"{field}_source"),
        ]
    return parse_distinct_pages(
        fetches,
        lambda pages: extraction.with_posting(extraction.with_meta_tags(pages)),
        *columns,
    )


def find_malformed_jsonld(fetches: DataFrame) -> DataFrame:
    """Return pages with non-blank JSON-LD blocks that cannot be parsed as is, with a count of recovered values.

    ``broken_blocks`` counts blocks that are invalid JSON. ``oversized_blocks`` lists the text of valid
    blocks that were read but exceed the limits of common parsers, such as 1,000 levels of nesting.
    """
    blocks = F.array_remove(jsonld.blocks(F.col("html_tags")), "")
    parsed = F.transform(
        blocks,
        lambda block: F.struct(
            block.alias("text"), parse_document(block).alias("document")
        ),
    )
    malformed = F.filter(
        parsed,
        lambda block: F.isnull(block["document"]) | was_oversized(block["document"]),
    )

    def filter_malformed_pages(pages: DataFrame) -> DataFrame:
        return with_column_once(
            extraction.with_jsonld(pages), "flawed", malformed
        ).where(F.size("flawed") > 0)

    oversized = F.filter("flawed", lambda block: F.isnotnull(block["document"]))["text"]
    broken_count = (F.size("flawed") - F.size(oversized)).alias("broken_blocks")
    recovered_count = F.size(F.array_remove("jsonld.recovered", False)).alias(
        "recovered_values"
    )
    return parse_distinct_pages(
        fetches,
        filter_malformed_pages,
        "fetched_url",
        broken_count,
        recovered_count,
        oversized.alias("oversized_blocks"),
    )


def profile_jsonld_fields(fetches: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per JSON path and value type in the pages' JSON-LD objects.

    The first occurrence of each path and type is flagged within its page, so a task keeps one
    aggregation buffer per path and type regardless of how many pages it reads.
    """

    def flag_first_occurrences(sorted_fields: Column) -> Column:
        def with_is_first(value: Column, index: Column) -> Column:
            return value.withField(
                "is_first", ~value.eqNullSafe(F.get(sorted_fields, index - 1))
            )

        return F.transform(sorted_fields, with_is_first)

    objects = F.filter("jsonld", lambda value: Json.root(value["document"]).is_object())
    fields = F.flatten(
        F.transform(
            objects,
            lambda value: flatten_json(Json.root(value["document"]), value["text"]),
        )
    )
    flagged_fields = let(F.sort_array(fields), flag_first_occurrences).alias("found")
    pages = materialize_distinct_pages(
        fetches, extraction.with_jsonld, "fetched_at", flagged_fields
    )
    return (
        pages.select("fetched_at", F.inline("found"))
        .groupBy("json_path", "kind")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if("is_first").alias("pages"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def compare_extractions(pages: DataFrame, key: str) -> DataFrame:
    """Return one row per page and field where lenient extraction (no fetched URL fallback) differs from standard."""

    def extract_values(lenient: bool) -> Column:
        fields = dict(post_fields(lenient))
        fields["images"] = to_json_array(fields["images"])
        if not lenient:
            fields["url"] = F.coalesce(fields["url"], "fetched_url")
        return F.array(*(fields[name] for name in _EXTRACTION_DEPENDENT))

    parsed = extraction.with_posting(extraction.with_meta_tags(pages))
    standard_extraction = parsed.withColumn("standard_value", extract_values(False))
    both_extractions = extraction.with_meta_tags(
        standard_extraction, lenient=True
    ).withColumns(
        {
            "folder_value": extract_values(True),
            "field_name": F.lit(list(_EXTRACTION_DEPENDENT)),
        }
    )
    comparisons = both_extractions.select(
        key, F.inline(F.arrays_zip("field_name", "standard_value", "folder_value"))
    )
    return comparisons.where(~F.equal_null("standard_value", "folder_value"))
