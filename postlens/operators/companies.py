"""Match posts to the companies that published them.

The rules, in priority order, are substring tests on normalised match keys:

1. the post's author contains the company name;
2. any JSON-LD byline contains the company name in its name, or the slug in its URL;
3. the post's URL contains the company slug;
4. the post's text starts with the company name.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.binding import let
from postlens.functions.json_values import Json, first_non_empty_text, parse_document
from postlens.functions.jsonld import byline
from postlens.functions.text import match_key, non_empty
from postlens.operators.latest import current_posts
from postlens.operators.substring_join import (
    SMALL_LIST_MAX_TERMS,
    SearchSpec,
    join_terms,
)
from postlens.session import configure

EVIDENCE_COLUMNS = ("url", "author", "content", "description", "raw_jsonld")


def with_match_evidence(posts: DataFrame) -> DataFrame:
    """Add ``evidence``, a struct of the match keys used by the rules, computed once per post."""
    configure(posts.sparkSession)
    return posts.withColumn("evidence", _build_evidence())


@cache
def _build_evidence() -> Column:
    def get_name_key(byline_value: Column) -> Column:
        return match_key(
            F.coalesce(
                Json(byline_value).string(),
                first_non_empty_text(Json(byline_value)["name"]),
            )
        )

    def get_url_key(byline_value: Column) -> Column:
        return match_key(
            first_non_empty_text(
                Json(byline_value)["url"], Json(byline_value)["sameAs"]
            )
        )

    def build_struct(bylines: Column) -> Column:
        # Match keys never contain a newline, so a match cannot span two concatenated bylines.
        return F.struct(
            match_key(F.col("author")).alias("author"),
            F.array_join(F.transform(bylines, get_name_key), "\n").alias(
                "byline_names"
            ),
            F.array_join(F.transform(bylines, get_url_key), "\n").alias("byline_urls"),
            match_key(F.col("url")).alias("url"),
            match_key(F.coalesce(non_empty(F.col("content")), "description")).alias(
                "text"
            ),
        )

    documents = F.transform("raw_jsonld", parse_document)
    return let(
        F.transform(documents, lambda document: byline(Json.root(document))),
        build_struct,
    )


def match_rule_by_name(name_key: Column) -> Column:
    """Return the lowest rule number by which ``evidence`` matches the name, or null."""
    return (
        F.when(F.contains("evidence.author", name_key), 1)
        .when(F.contains("evidence.byline_names", name_key), 2)
        .when(F.startswith("evidence.text", name_key), 4)
    )


def match_rule_by_slug(slug_key: Column) -> Column:
    """Return the lowest rule number by which ``evidence`` matches the slug, or null."""
    in_byline, in_url = (
        F.contains(f"evidence.{name}", slug_key) for name in ("byline_urls", "url")
    )
    return F.when(in_byline, 2).when(in_url, 3)


def matches_any_company(name_keys: Column, slug_keys: Column) -> Column:
    """Return whether ``evidence`` matches any of the names or slugs."""
    matches_name = F.exists(
        name_keys, lambda name: F.isnotnull(match_rule_by_name(name))
    )
    return matches_name | F.exists(
        slug_keys, lambda slug: F.isnotnull(match_rule_by_slug(slug))
    )


def match_companies(
    posts: DataFrame, companies: DataFrame, short_list: int = SMALL_LIST_MAX_TERMS
) -> DataFrame:
    """Return one row per post and matching company, adding ``company_id`` and the lowest ``match_rule``."""

    def get_rule(company: Column) -> Column:
        return F.least(
            match_rule_by_name(company["name"]), match_rule_by_slug(company["slug"])
        )

    keys = companies.select(
        "company_id",
        match_key(F.col("company_name")).alias("name"),
        match_key(F.col("slug")).alias("slug"),
    )
    searches = [
        SearchSpec(
            "name",
            F.concat_ws("\n", "evidence.author", "evidence.byline_names"),
            common=True,
        ),
        SearchSpec("slug", F.col("evidence.byline_urls"), common=True),
        SearchSpec("slug", F.col("evidence.url")),
        SearchSpec("name", F.col("evidence.text"), at_start=True),
    ]
    pairs = join_terms(
        with_match_evidence(posts),
        keys,
        lambda term: F.isnotnull(get_rule(term)),
        searches,
        short_list,
    )
    return pairs.select(
        *posts.columns, "term.company_id", get_rule(F.col("term")).alias("match_rule")
    )


def get_company_posts(
    records: DataFrame, companies: DataFrame, *columns: str
) -> DataFrame:
    """Apply ``match_companies`` to the current posts, retaining the given columns."""
    return match_companies(
        current_posts(records, *EVIDENCE_COLUMNS, *columns), companies
    )
