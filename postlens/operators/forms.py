"""Parse campaign forms into term lists and resolve their company slugs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import LINE_BREAK, split_terms
from postlens.functions.urls import company_slug
from postlens.operators.logs import Log
from postlens.operators.search import with_hits
from postlens.site import Site

# Term kind -> (input text column, output array column, separator).
TERM_FIELDS = {
    "keyword": ("keywords_text", "keywords", LINE_BREAK),
    "company": ("companies_text", "companies", LINE_BREAK),
    "url": ("urls_text", "pasted_urls", LINE_BREAK),
    "filter_name": ("names_text", "filter_names", ","),
    "slug": ("slugs_text", "typed_slugs", ","),
}
SEARCHING_MODES = ("event", "company")
# Number of top search hits checked when looking up a company's slug.
SLUG_LOOKUP_TOP_N = 6


def parse_forms(campaigns: DataFrame) -> DataFrame:
    """Replace each campaign's free-text fields with ordered arrays of terms."""
    term_arrays = {
        name: split_terms(F.col(text_col), separator)
        for text_col, name, separator in TERM_FIELDS.values()
    }
    return campaigns.withColumns(term_arrays).drop(
        *(text_col for text_col, _, _ in TERM_FIELDS.values())
    )


def explode_terms(forms: DataFrame) -> DataFrame:
    """Return one row per term, with its ``kind`` and 1-based ``pos`` in its list."""
    terms_by_kind = F.create_map(
        *(
            part
            for kind, (_, name, _) in TERM_FIELDS.items()
            for part in (F.lit(kind), F.col(name))
        )
    )
    return (
        forms.select("campaign_id", F.explode(terms_by_kind).alias("kind", "terms"))
        .select("campaign_id", "kind", F.posexplode("terms").alias("pos", "term"))
        .withColumn("pos", F.col("pos") + 1)
    )


def has_company_filter() -> Column:
    """Return whether a form's company filter is active. It requires at least one name, even if slugs are given."""
    return F.col("only_company") & (F.size("filter_names") > 0)


def discover_slugs(
    names: DataFrame, search_log: Log, site: Site, as_of: str | None = None
) -> DataFrame:
    """Add ``found``: the distinct slugs in the search results for ``company_name``, in rank order."""
    top_hits = F.filter("hits", lambda hit: hit["rank"] <= SLUG_LOOKUP_TOP_N)
    urls = F.transform(
        top_hits, lambda hit: F.coalesce(hit["link"], hit["formatted_url"])
    )
    slugs = F.transform(
        urls, lambda url: F.when(site.is_company_page(url), company_slug(url))
    )

    def extract_slugs(responses: DataFrame) -> DataFrame:
        return with_hits(responses).select(
            "query_text", *search_log.order, slugs.alias("found")
        )

    lookups = names.withColumn(
        "query_text", site.query("slug_lookup", company=F.col("company_name"))
    )
    distinct_slugs = F.array_distinct(F.array_compact(F.coalesce("found", F.array())))
    is_lookup = F.col("query_text").startswith(site.query_start("slug_lookup"))
    results = search_log.where(is_lookup).look_up(
        lookups, extract_slugs, as_of, pick=False
    )
    return results.select(*names.columns, distinct_slugs.alias("found"))


def resolve_slugs(
    forms: DataFrame, search_log: Log, site: Site, as_of: str | None = None
) -> DataFrame:
    """Add ``slugs``: the user-entered slugs, then those discovered for each name that no earlier slug contains.

    Those names are added as ``looked_up``.

    Slugs are resolved only for campaigns that search and filter by company. The result depends on name
    order, so lookups are collected into an array per campaign, bounded by the number of names on the form.
    """
    needs_slugs = F.col("search_mode").isin(*SEARCHING_MODES) & has_company_filter()
    names = forms.where(needs_slugs).select(
        "campaign_id",
        *([as_of] if as_of else []),
        F.posexplode("filter_names").alias("pos", "company_name")
    )
    lookups = (
        discover_slugs(names, search_log, site, as_of)
        .groupBy("campaign_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("pos", "company_name", "found"))
            ).alias("lookups")
        )
    )

    def build_state(slugs: Column, names: Column) -> Column:
        return F.struct(slugs.alias("slugs"), names.alias("looked_up"))

    def merge_lookup(acc: Column, lookup: Column) -> Column:
        slugs, name = acc["slugs"], lookup["company_name"]
        has_slug = F.exists(slugs, lambda slug: F.lower(slug).contains(F.lower(name)))
        merged_slugs = F.concat(slugs, F.array_except(lookup["found"], slugs))
        return F.when(has_slug, acc).otherwise(
            build_state(merged_slugs, F.array_append(acc["looked_up"], name))
        )

    empty_array = F.array().cast("array<string>")
    resolved = F.aggregate(
        "lookups", build_state(F.col("typed_slugs"), empty_array), merge_lookup
    )
    return forms.join(lookups, "campaign_id", "left").select(
        *forms.columns,
        F.inline(F.array(F.coalesce(resolved, build_state(empty_array, empty_array))))
    )


def explode_slugs(resolved_forms: DataFrame) -> DataFrame:
    """Return one row per resolved slug, with its 1-based ``pos`` and ``origin`` (typed or discovered)."""
    origin = F.when(F.col("index") < F.size("typed_slugs"), "typed").otherwise(
        "discovered"
    )
    exploded = resolved_forms.select(
        "campaign_id", "typed_slugs", F.posexplode("slugs").alias("index", "slug")
    )
    return exploded.select(
        "campaign_id", (F.col("index") + 1).alias("pos"), "slug", origin.alias("origin")
    )
