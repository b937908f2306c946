"""Extract tags and visible text from HTML with single-pass regular expressions.

Each match is anchored to the end of the previous one and repeated groups are possessive, so a page
is scanned left to right like a tokenizer, avoiding deep recursion regardless of its length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.arrays import first_where
from postlens.functions.binding import let
from postlens.functions.entities import decode_references
from postlens.functions.text import non_empty, strip

# Supported tags and the attributes extracted from each. Tag names must have distinct first letters.
TAG_ATTRIBUTES = {
    "meta": ("property", "name", "content"),
    "link": ("rel", "href"),
    "img": ("src",),
    "script": ("type",),
    "title": (),
}

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s>]*)"""
_INSIDE_TAG = rf"(?:[^>=]+|=\s*{_VALUE})*+"
_TAG_REST = rf"{_INSIDE_TAG}>"
# Comments, scripts and styles run to the end of the page if they are not closed.
_COMMENT = r"<!--(?:[^-]+|-(?!->))*+(?:-->)?+"
_SCRIPT = rf"<script{_NAME_END}{_TAG_REST}(?:[^<]+|<(?!/script{_NAME_END}))*+"
_STYLE = rf"<style{_NAME_END}{_TAG_REST}(?:[^<]+|<(?!/style{_NAME_END}))*+"
_MARKUP = rf"(?:{_COMMENT}|{_SCRIPT}|{_STYLE}|</?[a-z]{_TAG_REST}|<[!?/][^>]*+>)"
# Treat an unterminated tag as text. Consume it in one step to avoid retrying at every < inside it.
_TEXT = rf"(?:[^<]+|(?!{_MARKUP})<(?:[a-z!?/]{_INSIDE_TAG}\z)?)"
# A closed title may contain tag-like text; an unclosed one ends at the next markup.
_CLOSED_TITLE_TEXT = (
    r"(?:[^<]+|<(?!!--|/?title|meta|link|img|script|style))*+(?=</title)"
)
_TAG_WITH_TEXT_PATTERNS = {
    "script": _SCRIPT,
    "title": rf"<title{_NAME_END}{_TAG_REST}(?:{_CLOSED_TITLE_TEXT}|{_TEXT}*+)",
}


def parse_tags(html: Column, names: Sequence[str] = tuple(TAG_ATTRIBUTES)) -> Column:
    """Parse the requested tags in document order, ignoring any inside comments, scripts and styles.

    Each tag is a struct of its ``name``, its decoded ``attributes`` (empty strings when missing) and,
    for a script or title, its raw inner ``text``.
    """
    tag_pattern = "|".join(
        _TAG_WITH_TEXT_PATTERNS.get(name, f"<{name}{_NAME_END}{_TAG_REST}")
        for name in names
    )
    skip_pattern = rf"[^<]+|(?!<(?:{'|'.join(names)}){_NAME_END})(?:{_MARKUP}|{_TEXT})"
    raw_tags = F.regexp_extract_all(
        html, F.lit(rf"(?i)\G(?:{skip_pattern})*+({tag_pattern}|\z)")
    )
    return F.transform(
        F.array_remove(raw_tags, ""), lambda raw_tag: _parse_tag(raw_tag, names)
    )


def _parse_tag(raw_tag: Column, names: Sequence[str]) -> Column:
    def try_parse_as(name: str) -> Column:
        pairs = [
            part
            for key in TAG_ATTRIBUTES[name]
            for part in (F.lit(key), _attribute(raw_tag, key))
        ]
        text = (
            F.regexp_replace(raw_tag, rf"\A<{_TAG_REST}", "")
            if name in _TAG_WITH_TEXT_PATTERNS
            else F.lit("")
        )
        tag = F.struct(
            F.lit(name).alias("name"),
            F.create_map(*pairs).alias("attributes"),
            text.alias("text"),
        )
        return F.when(F.substring(raw_tag, 2, 1).isin(name[0], name[0].upper()), tag)

    def decode_attributes(tag: Column) -> Column:
        values = F.transform_values(
            tag["attributes"], lambda _, raw: decode_references(raw, in_attribute=True)
        )
        return tag.withField("attributes", values)

    return let(F.coalesce(*map(try_parse_as, names)), decode_attributes)


def _attribute(raw_tag: Column, name: str) -> Column:
    """Extract an attribute's raw value. Duplicates overwrite the capture group, so the last one is returned."""
    value_pattern = (
        r"""(?:\s*=\s*["']?)?((?<=")[^"]*|(?<=')[^']*|(?<=[=\s])[^\s>]*|)["']?"""
    )
    skip_pattern = rf"[^\s/>][^\s/>=]*(?:\s*=\s*{_VALUE})?"
    return F.regexp_extract(
        raw_tag,
        rf"(?i)\A<\w+(?:[\s/]+|{name}(?=[\s/>=]){value_pattern}|{skip_pattern})*+",
        1,
    )


def filter_tags_by_name(tags: Column, name: str) -> Column:
    """Filter the output of ``parse_tags`` by tag name."""
    return F.filter(tags, lambda tag: tag["name"] == name)


def meta_content(tags: Column, label_attribute: str, label: str) -> Column:
    """Return the content of the first meta tag with the given ``property`` or ``name``, or null if empty."""
    meta = first_where(
        tags["attributes"], lambda attributes: attributes[label_attribute] == label
    )
    return non_empty(meta["content"])


def canonical_url(tags: Column) -> Column:
    """Return the URL of the first link tag whose ``rel`` has the ``canonical`` token, or null if empty."""
    link = first_where(
        tags["attributes"],
        lambda attributes: attributes["rel"].rlike(r"(?<!\S)canonical(?!\S)"),
    )
    return non_empty(link["href"])


def page_title(tags: Column) -> Column:
    """Return the decoded, untrimmed text of the first title element, or null if empty."""
    raw = F.get(filter_tags_by_name(tags, "title"), 0)["text"]
    return let(raw, lambda text: F.when(text != "", decode_references(text)))


def image_sources(tags: Column) -> Column:
    """Return the ``src`` of every img tag."""
    return F.transform(
        filter_tags_by_name(tags, "img"), lambda tag: tag["attributes"]["src"]
    )


def visible_text(html: Column) -> Column:
    """Return the visible text nodes, decoded, stripped and joined with single spaces."""
    text_nodes = F.regexp_extract_all(
        html, F.lit(rf"(?i)\G(?:\s+|{_MARKUP})*+({_TEXT}*+)")
    )
    cleaned = F.transform(text_nodes, lambda node: strip(decode_references(node)))
    return F.array_join(F.array_remove(cleaned, ""), " ")
