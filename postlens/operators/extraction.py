"""Extract post records from a DataFrame with an ``html`` column.

Extraction runs in stages, each of which adds columns: tags, JSON-LD values, the posting, its
counters, and finally the record. Each row depends only on its own page, so all stages run in the
scan task, and Spark prunes the fields that a query does not select.

The expressions are large and slow to build from Python, so each is built once and cached.
"""

from enum import StrEnum
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import jsonld, markup
from postlens.functions.arrays import flat_map, last, last_where
from postlens.functions.binding import with_column_once
from postlens.functions.counts import extract_count
from postlens.functions.dates import normalize_iso_datetime
from postlens.functions.json_values import Json, first_non_empty_text, parse_document
from postlens.functions.text import non_empty
from postlens.session import configure

# Image URLs of at most this many characters are treated as icons.
ICON_URL_LENGTH = 20

# Source columns for each field, in order of preference.
FALLBACKS = {
    "url": ("og_url", "canonical_url"),
    "title": ("posting_title", "og_title", "page_title"),
    "description": ("posting_description", "og_description"),
}

_OPEN_GRAPH = ("title", "description", "url", "image")
_COUNT_NOUNS = {"likes": "like", "comments": "comment"}
_REDUCED_COUNT_LABELS = {
    "likes": "like",
    "comments": "comment",
    "reposts": "share|resha",
}


class ExtractionMode(StrEnum):
    """Supported page parsing modes."""

    STANDARD = "standard"
    """JSON-LD first, then Open Graph tags, then the visible text."""

    LENIENT = "lenient"
    """For hand-saved pages: also accepts meta tags by ``name`` and lists of plain author names."""

    REDUCED = "reduced"
    """Only well-formed JSON-LD and the canonical link. The one extraction that reads reposts."""


def parse_pages(
    pages: DataFrame, extraction: ExtractionMode = ExtractionMode.STANDARD
) -> DataFrame:
    """Add the post record fields to every page. Page content never causes a row to fail or be dropped.

    If a page declares no URL, ``url`` falls back to ``fetched_url`` when that column exists.
    Existing columns with the same name as a field or stage column are overwritten.
    """
    if extraction == ExtractionMode.REDUCED:
        staged, fields = _with_reduced_stages(pages), _reduced_record()
    else:
        lenient = extraction == ExtractionMode.LENIENT
        staged, fields = with_post_stages(pages, lenient), post_fields(lenient)
    if "fetched_url" in pages.columns:
        fields = {**fields, "url": F.coalesce(fields["url"], "fetched_url")}
    passthrough_columns = (name for name in pages.columns if name not in fields)
    return staged.select(
        *passthrough_columns, *(value.alias(name) for name, value in fields.items())
    )


def with_post_stages(pages: DataFrame, lenient: bool = False) -> DataFrame:
    """Add the intermediate columns that ``post_fields`` depends on."""
    return with_meta_tags(with_counts(with_tags(pages)), lenient)


def with_tags(
    pages: DataFrame, names: tuple[str, ...] = tuple(markup.TAG_ATTRIBUTES)
) -> DataFrame:
    """Add ``html_tags`` if it is missing. Call this first so that several stages share one parsing pass."""
    configure(pages.sparkSession)
    return (
        pages
        if "html_tags" in pages.columns
        else with_column_once(pages, "html_tags", _tags(names))
    )


def with_meta_tags(pages: DataFrame, lenient: bool = False) -> DataFrame:
    """Add the four ``og_`` fields, ``meta_description``, ``canonical_url`` and ``page_title``."""
    return with_tags(pages).withColumns(_meta_fields(lenient))


def with_page_text(pages: DataFrame) -> DataFrame:
    """Add ``page_text``, the page's visible text."""
    return pages.withColumn("page_text", _page_text())


def with_jsonld(pages: DataFrame) -> DataFrame:
    """Add ``jsonld``, the page's JSON-LD values in document order."""
    return with_column_once(with_tags(pages, ("script",)), "jsonld", _jsonld_values())


def with_posting(pages: DataFrame) -> DataFrame:
    """Add ``posting``, the first JSON-LD object that describes a post, and its basic fields."""
    with_position = with_column_once(with_jsonld(pages), "posting_pos", _posting_pos())
    posting = F.try_element_at("jsonld", F.col("posting_pos"))["document"]
    return with_position.withColumn("posting", posting).withColumns(_posting_fields())


def with_counters(pages: DataFrame) -> DataFrame:
    """Add the posting's ``counters``, and the last value per kind as ``counted_likes`` and ``counted_comments``."""
    return with_column_once(with_posting(pages), "counters", _counters()).withColumns(
        _counter_fields()
    )


def with_counts(pages: DataFrame) -> DataFrame:
    """Add ``likes``, ``comments`` and their sources, using counters and falling back to the visible text."""
    is_counter_missing = F.isnull("counted_likes") | F.isnull("counted_comments")
    with_text = with_counters(pages).withColumn(
        "page_text", F.when(is_counter_missing, _page_text())
    )
    return with_text.withColumns(_count_fields())


@cache
def _tags(names: tuple[str, ...]) -> Column:
    return markup.parse_tags(F.col("html"), names)


@cache
def _page_text() -> Column:
    return markup.visible_text(F.col("html"))


@cache
def _meta_fields(lenient: bool) -> dict[str, Column]:
    tags = F.col("html_tags")
    key_attributes = ("property", "name") if lenient else ("property",)
    open_graph = {
        f"og_{field}": F.coalesce(
            *(markup.meta_content(tags, attr, f"og:{field}") for attr in key_attributes)
        )
        for field in _OPEN_GRAPH
    }
    return {
        **open_graph,
        "meta_description": markup.meta_content(tags, "name", "description"),
        "canonical_url": markup.canonical_url(tags),
        "page_title": markup.page_title(tags),
    }


@cache
def _jsonld_values() -> Column:
    return jsonld.values(jsonld.blocks(F.col("html_tags")))


@cache
def _posting_pos() -> Column:
    positions = F.transform(
        "jsonld",
        lambda value, index: F.when(jsonld.is_posting(value["document"]), index + 1),
    )
    return F.array_min(positions)


@cache
def _posting_fields() -> dict[str, Column]:
    posting = Json.root(F.col("posting"))
    return {
        "posting_type": non_empty(jsonld.type_name(posting)),
        "posting_title": first_non_empty_text(posting["headline"], posting["name"]),
        "posting_description": first_non_empty_text(posting["description"]),
        "posting_images": jsonld.image_urls(posting),
        "content": first_non_empty_text(posting["articleBody"], posting["headline"]),
        "raw_date": first_non_empty_text(
            posting["datePublished"], posting["uploadDate"]
        ),
        "shared_url": first_non_empty_text(posting["sharedContent"]["url"]),
        "shared_image": jsonld.shared_image(posting),
    }


@cache
def _counters() -> Column:
    return jsonld.counters(Json.root(F.col("posting")))


@cache
def _counter_fields() -> dict[str, Column]:
    def get_last_count(kind: str) -> Column:
        return last_where(F.col("counters"), lambda counter: counter["kind"] == kind)[
            "count_value"
        ]

    return {
        f"counted_{name}": get_last_count(noun) for name, noun in _COUNT_NOUNS.items()
    }


@cache
def _count_fields() -> dict[str, Column]:
    columns = {}
    for name, noun in _COUNT_NOUNS.items():
        from_counter = F.col(f"counted_{name}")
        from_text = extract_count(F.col("page_text"), noun)
        columns[name] = F.coalesce(from_counter, from_text)
        columns[f"{name}_source"] = (
            F.when(F.isnotnull(from_counter), "counter")
            .when(F.isnotnull(from_text), "text")
            .otherwise("none")
        )
    return columns


@cache
def post_fields(lenient: bool) -> dict[str, Column]:
    """Return the post record fields as expressions over the columns added by ``with_post_stages``."""
    inline_images = F.filter(
        markup.image_sources(F.col("html_tags")),
        lambda src: F.length(src) > ICON_URL_LENGTH,
    )
    images = F.concat(
        "posting_images", F.array("shared_image", "og_image"), inline_images
    )
    return {
        "url": F.coalesce(*FALLBACKS["url"]),
        "title": F.coalesce(*FALLBACKS["title"]),
        "description": F.coalesce(
            *FALLBACKS["description"], *(["meta_description"] if lenient else [])
        ),
        "content": F.col("content"),
        "likes": F.col("likes"),
        "comments": F.col("comments"),
        "author": jsonld.author(Json.root(F.col("posting")), lenient),
        "date_published": normalize_iso_datetime(F.col("raw_date")),
        "images": F.array_distinct(F.array_compact(images)),
        "shared_url": F.col("shared_url"),
        "raw_jsonld": F.col("jsonld.text"),
        "reposts": F.lit(None).cast("bigint"),
    }


def _with_reduced_stages(pages: DataFrame) -> DataFrame:
    staged = with_tags(pages, ("script", "link"))
    for name, value in _reduced_stages().items():
        staged = with_column_once(staged, name, value)
    return staged


@cache
def _reduced_stages() -> dict[str, Column]:
    parsed = F.transform(
        jsonld.blocks(F.col("html_tags")),
        lambda block: F.struct(
            block.alias("text"), parse_document(block).alias("document")
        ),
    )
    return {
        "objects": F.filter(
            parsed, lambda block: Json.root(block["document"]).is_object()
        ),
        "counters": flat_map(
            F.col("objects.document"),
            lambda doc: jsonld.parse_plain_counters(Json.root(doc)),
        ),
    }


@cache
def _reduced_record() -> dict[str, Column]:
    articles = F.filter(
        "objects.document",
        lambda document: Json.root(document)["articleBody"].is_filled(),
    )

    def get_last_text(key: str) -> Column:
        return last(
            F.array_compact(
                F.transform(
                    articles,
                    lambda article: first_non_empty_text(Json.root(article)[key]),
                )
            )
        )

    def get_last_count(label: str) -> Column:
        return last_where(
            F.col("counters"), lambda counter: counter["label"].rlike(f"(?i){label}")
        )["count"]

    return {
        "url": markup.canonical_url(F.col("html_tags")),
        "title": get_last_text("headline"),
        "content": get_last_text("articleBody"),
        "date_published": get_last_text("datePublished"),
        "images": F.array().cast("array<string>"),
        "raw_jsonld": F.col("objects.text"),
        **{
            name: get_last_count(label) for name, label in _REDUCED_COUNT_LABELS.items()
        },
        **{
            name: F.lit(None).cast("string")
            for name in ("description", "author", "shared_url")
        },
    }
