"""Extract JSON-LD from a page and read post metadata from its posting object."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.arrays import first_where, flat_map
from postlens.functions.binding import let
from postlens.functions.counts import parse_display_count
from postlens.functions.json_text import split_raw_items
from postlens.functions.json_values import (
    Json,
    first_non_empty,
    first_non_empty_text,
    parse_document,
)
from postlens.functions.text import strip

# Supported schema.org types and keys. Keys are listed in order of preference.
POSTING_TYPES = ("SocialMediaPosting", "VideoObject")
POSTING_KEYS = ("articleBody", "interactionStatistic")
BYLINE_KEYS = ("author", "creator", "publisher")
IMAGE_KEYS = ("thumbnailUrl", "image", "thumbnail", "thumbnailImage")

_OBJECT_BOUNDARY = r"(?U)(?<=\})[\s\x1c-\x1f]*+(?=\{)"
_VALUES_SCHEMA = "array<struct<text: string, document: variant, recovered: boolean>>"


def blocks(tags: Column) -> Column:
    """Return the stripped text of each JSON-LD script tag."""

    def strip_if_needed(text: Column) -> Column:
        # Stripping scans the whole string, and most blocks do not need it.
        return F.when(text.startswith("{") & text.endswith("}"), text).otherwise(
            strip(text)
        )

    scripts = F.filter(
        tags, lambda tag: tag["attributes"]["type"] == "application/ld+json"
    )
    return F.transform(scripts["text"], strip_if_needed)


def values(block_texts: Column) -> Column:
    """Parse JSON-LD blocks into structs of JSON ``text``, parsed ``document`` and a ``recovered`` flag.

    Top-level arrays are flattened. A malformed block is split between concatenated objects, and
    the fragments that parse are marked as recovered.
    """

    def to_unparsed_entries(texts: Column, recovered: Column) -> Column:
        null_doc = F.lit(None).cast("variant").alias("document")
        return F.transform(
            texts,
            lambda text: F.struct(
                text.alias("text"), null_doc, recovered.alias("recovered")
            ),
        )

    def parse_entry(entry: Column) -> Column:
        return entry.withField(
            "document", F.coalesce(entry["document"], parse_document(entry["text"]))
        )

    def split_block(block: Column) -> Column:
        text = block["text"]
        is_malformed = F.isnull(block["document"])
        parts = to_unparsed_entries(
            F.when(is_malformed, F.split(text, _OBJECT_BOUNDARY)).otherwise(
                split_raw_items(text)
            ),
            is_malformed,
        )
        return F.when(
            is_malformed | Json.root(block["document"]).is_array(), parts
        ).otherwise(F.array(block))

    # The parse expression is large and slow to plan, so two passes share it: blocks first, then their parts.
    def parse_pass(entries: Column, should_split: Column) -> Column:
        return F.transform(
            F.when(should_split, flat_map(entries, split_block)).otherwise(entries),
            parse_entry,
        )

    initial = to_unparsed_entries(block_texts, F.lit(False)).cast(_VALUES_SCHEMA)
    return F.filter(
        F.aggregate(F.lit([False, True]), initial, parse_pass),
        lambda value: F.isnotnull(value["document"]),
    )


def type_name(node: Json) -> Column:
    """Return an object's ``@type`` or ``type``, joining a list of strings with spaces."""

    def format_type(type_value: Column) -> Column:
        names = F.transform(Json(type_value).items(), lambda name: Json(name).string())
        return F.coalesce(F.array_join(names, " "), Json(type_value).text())

    return let(first_non_empty(node["@type"], node["type"]), format_type)


def is_posting(document: Column) -> Column:
    """Check whether a parsed value is a posting object, based on its type or keys."""
    node = Json.root(document)
    has_key = F.isnotnull(F.coalesce(*(node[key].value() for key in POSTING_KEYS)))
    return has_key | type_name(node).rlike("|".join(POSTING_TYPES))


def find_posting(json_texts: Column) -> Column:
    """Parse a record's stored JSON-LD values and return the first posting, or null."""
    return first_where(F.transform(json_texts, parse_document), is_posting)


def byline(node: Json) -> Column:
    """Return the first non-empty byline as a variant holding an object, a string or a list."""
    return first_non_empty(*(node[key] for key in BYLINE_KEYS))


def byline_key(node: Json) -> Column:
    """Return the key under which the byline was found."""
    return F.coalesce(*(F.when(node[key].is_filled(), key) for key in BYLINE_KEYS))


def author(posting: Json, lenient: bool = False) -> Column:
    """Return the author's name. If ``lenient``, also accept the first item in a list of plain names."""

    def extract_name(variant: Column) -> Column:
        node = Json(variant)
        candidates = [
            node.string(),
            first_non_empty_text(node["name"], node["url"], node[0]["name"]),
        ]
        if lenient:
            is_plain_name = node[0].is_string() | node[0].is_number()
            candidates.append(
                F.when(is_plain_name & (node[0].text() != ""), node[0].text())
            )
        return F.coalesce(*candidates)

    return let(byline(posting), extract_name)


def shared_image(posting: Json) -> Column:
    """Return the preview image URL of the post's shared content."""
    shared = posting["sharedContent"]
    preview = first_non_empty(shared["image"], shared["thumbnail"])
    return let(preview, lambda image: first_non_empty_text(Json(image)["url"]))


def image_urls(posting: Json) -> Column:
    """Return one URL per image key, read from a string or an object, with null for missing URLs."""
    images = F.array(*(posting[key].value() for key in IMAGE_KEYS))
    return F.transform(
        images,
        lambda image: F.coalesce(
            Json(image).string(), first_non_empty_text(Json(image)["url"])
        ),
    )


def counters(posting: Json) -> Column:
    """Return the posting's top-level counters: ``counter_pos``, ``kind`` (like, comment, other), ``count_value``."""

    def parse_counter(item: Column, index: Column) -> Column:
        counter = Json(item)
        label = counter["interactionType"].text()
        user_count = counter["userInteractionCount"]
        kind = F.when(label.rlike("(?i)like"), "like").when(
            label.rlike("(?i)comment"), "comment"
        )
        raw = F.when(user_count.is_filled(), user_count.value()).otherwise(
            counter["interactionCount"].value()
        )
        count = let(
            raw,
            lambda value: F.coalesce(
                Json(value).truncated(), parse_display_count(Json(value).string())
            ),
        )
        fields = F.struct(
            (index + 1).alias("counter_pos"),
            kind.otherwise("other").alias("kind"),
            count.alias("count_value"),
        )
        return F.when(counter.is_object(), fields)

    primary = posting["interactionStatistic"]
    fallback = posting["interactionStatistics"]
    raw_counters = F.when(primary.is_filled(), primary.one_or_many()).otherwise(
        fallback.one_or_many()
    )
    return F.array_compact(F.transform(raw_counters, parse_counter))


def parse_plain_counters(node: Json) -> Column:
    """Parse the ``label`` and ``count`` of each of an object's counters for the reduced extraction.

    Counts must be plain integers. The list is truncated before the first invalid counter.
    """

    def parse_counter(item: Column) -> Column:
        counter = Json(item)
        label = counter["interactionType"].text()
        raw = counter["userInteractionCount"]
        parsed_count = F.regexp_substr(
            strip(raw.string()), F.lit(r"\A[+-]?[0-9]+\z")
        ).try_cast("bigint")
        count = F.when(
            raw.is_filled(), F.coalesce(raw.truncated(), parsed_count)
        ).otherwise(0)
        is_invalid = ~counter.is_object() | (
            label.rlike("(?i)like|comment|share|resha") & F.isnull(count)
        )
        return F.struct(
            label.alias("label"), count.alias("count"), is_invalid.alias("faulty")
        )

    def take_while_valid(parsed_counters: Column) -> Column:
        first_invalid_pos = F.array_position(
            F.array_append(parsed_counters["faulty"], True), True
        ).cast("int")
        return F.slice(parsed_counters, 1, first_invalid_pos - 1)

    return let(
        F.transform(node["interactionStatistic"].one_or_many(), parse_counter),
        take_while_valid,
    )
