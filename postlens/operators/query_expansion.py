"""Expand a campaign's keywords, companies and slugs into search queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.arrays import flat_map
from postlens.operators.ordering import number_rows
from postlens.site import Site


def build_campaign_queries(
    forms: DataFrame, site: Site, *passthrough_cols: str
) -> DataFrame:
    """Return the distinct queries for each event and company campaign, with the form's ``passthrough_cols``.

    ``emitted`` is a sort key that orders a campaign's queries by first occurrence. The lists are exploded
    one at a time, so no array ever holds more than one keyword's queries.
    """
    query_groups = _build_event_query_groups(forms, site).unionByName(
        _build_company_query_groups(forms, site), allowMissingColumns=True
    )
    return (
        query_groups.select(
            "campaign_id",
            *passthrough_cols,
            "major",
            "minor",
            F.posexplode("group").alias("place", "query_text")
        )
        .groupBy("campaign_id", *passthrough_cols, "query_text")
        .agg(F.min(F.struct("major", "minor", "place")).alias("emitted"))
    )


def with_query_pos(queries: DataFrame) -> DataFrame:
    """Add ``query_pos``, the 1-based position of each query within its campaign."""
    numbered = number_rows(queries, ["campaign_id"], ["emitted"], "query_pos")
    return numbered.withColumn("query_pos", F.col("query_pos").cast("int"))


def _build_event_query_groups(forms: DataFrame, site: Site) -> DataFrame:
    """Build each keyword's queries in order: unscoped, with each slug, then with each company."""
    keyword = F.col("keyword")
    queries = F.concat(
        _unscoped_queries(site, keyword),
        _keyword_slug_queries(site, keyword, F.col("slugs")),
        flat_map(
            F.col("companies"),
            lambda company: _keyword_company_queries(site, keyword, company),
        ),
    )
    return _explode_mode_terms(forms, "event", "keywords", "keyword").withColumns(
        {"minor": F.lit(0), "group": queries}
    )


def _build_company_query_groups(forms: DataFrame, site: Site) -> DataFrame:
    """Build each company's queries in order: scoped to each slug's page, unscoped, then with each keyword."""
    company = F.col("company")
    keyword = F.col("keyword")

    def build_page_queries(slug: Column) -> Column:
        return F.array(
            site.query("company_page", slug=slug),
            site.query("on_company_page", slug=slug, term=company),
        )

    base_queries = F.concat(
        flat_map(F.col("slugs"), build_page_queries), _unscoped_queries(site, company)
    )
    # Keyword-and-slug queries are the same for every company, so emit them only for the first to avoid duplicates.
    slugs_to_emit = F.when(F.col("major") == 0, F.col("slugs")).otherwise(F.array())
    keyword_queries = F.concat(
        _keyword_slug_queries(site, keyword, slugs_to_emit),
        _keyword_company_queries(site, keyword, company),
    )
    return (
        _explode_mode_terms(forms, "company", "companies", "company")
        .select(
            "*", F.posexplode(F.array_prepend("keywords", "")).alias("minor", "keyword")
        )
        .withColumn(
            "group",
            F.when(F.col("minor") == 0, base_queries).otherwise(keyword_queries),
        )
    )


def _explode_mode_terms(
    forms: DataFrame, mode: str, terms_col: str, output_col: str
) -> DataFrame:
    """Explode ``terms_col`` for forms in ``mode``, repartitioning to spread a large form across tasks."""
    mode_forms = forms.where(F.col("search_mode") == mode)
    return mode_forms.select(
        "*", F.posexplode(terms_col).alias("major", output_col)
    ).repartition("campaign_id", "major")


def _unscoped_queries(site: Site, term: Column) -> Column:
    return F.array(site.query("posts", term=term), site.query("feed", term=term))


def _keyword_slug_queries(site: Site, keyword: Column, slugs: Column) -> Column:
    templates = ("on_company_page", "linking_company_page")
    return flat_map(
        slugs,
        lambda slug: F.array(
            *(site.query(name, slug=slug, term=keyword) for name in templates)
        ),
    )


def _keyword_company_queries(site: Site, keyword: Column, company: Column) -> Column:
    templates = ("posts_naming_company", "feed_naming_company")
    return F.array(
        *(site.query(name, term=keyword, company=company) for name in templates)
    )
