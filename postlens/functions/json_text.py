"""Operations on raw JSON text, based on tracking bracket depth.

A parser rounds numbers, sorts keys, and rejects input that exceeds its depth or length limits. These functions
have no such limits and return extracted values verbatim.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.arrays import last_where, prefix_sums
from postlens.functions.binding import let

# Spark's JSON parser rejects input that exceeds these limits.
_MAX_NESTING_DEPTH = 1000
_MAX_NUMBER_LENGTH = 1000
_MAX_NAME_LENGTH = 50_000
_MAX_STRING_LENGTH = 20_000_000

_WHITESPACE = " \t\n\r"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_VALID_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NUMBER_CHAR = r"[\d.eE+-]"
# The parser counts a character above U+FFFF as two, so half its limit is safe.
_SHORT_STRING = rf'"(?:[^"\\]|\\.){{0,{_MAX_NAME_LENGTH // 2}}}+"'
_SHORT_NUMBER = f"{_NUMBER_CHAR}{{1,{_MAX_NUMBER_LENGTH}}}+(?!{_NUMBER_CHAR})"
_SAFE_TOKENS = rf'(?:{_SHORT_STRING}|{_SHORT_NUMBER}|[^"\[\]{{}}\d.eE+-]++)++'
_LEVELS_PER_LAYER = _MAX_NESTING_DEPTH // 2


def trim_json(text: Column) -> Column:
    """Strip leading and trailing whitespace from JSON text."""
    return F.btrim(text, F.lit(_WHITESPACE))


def split_raw_items(array_text: Column) -> Column:
    """Split a valid JSON array into its raw elements, or an object into its raw ``"name": value`` entries."""

    def split_top_level(segments: Column) -> Column:
        def mark_boundary(segment: Column, depth: Column) -> Column:
            ends_item = segment.endswith(",") & (depth == 1) | (depth == 0)
            return F.when(
                ends_item, F.overlay(segment, F.lit("\0"), F.length(segment))
            ).otherwise(segment)

        depths = prefix_sums(
            F.transform(
                segments, lambda segment: _depth_delta(F.right(segment, F.lit(1)))
            )
        )
        # Valid JSON never contains a raw NUL, so it is safe to use as a delimiter.
        joined = F.array_join(
            F.slice(F.zip_with(segments, depths, mark_boundary), 2, F.size(segments)),
            "",
        )
        return F.array_remove(F.transform(F.split(joined, "\0"), trim_json), "")

    return let(
        F.regexp_extract_all(
            array_text, F.lit(rf'\G(?:{_STRING}|[^"\[\]{{}},]++)*+.'), 0
        ),
        split_top_level,
    )


def get_raw_member(object_text: Column, key: str) -> Column:
    """Return the raw value for ``key`` in a valid JSON object, using the last occurrence of a duplicate key."""

    def matches_key(entry: Column) -> Column:
        return (
            F.try_parse_json(F.regexp_substr(entry, F.lit(_STRING))).try_cast("string")
            == key
        )

    return F.regexp_replace(
        last_where(split_raw_items(object_text), matches_key),
        rf"\A{_STRING}\s*+:\s*+",
        "",
    )


def may_exceed_parser_limits(text: Column) -> Column:
    """Check whether the text might exceed Spark's parser limits; false guarantees that it does not."""
    many_brackets = rf"\A(?:[^\[{{]*+.){{{_MAX_NESTING_DEPTH}}}+"
    long_number = f"(?<!{_NUMBER_CHAR}){_NUMBER_CHAR}{{{_MAX_NUMBER_LENGTH}}}"
    size = F.octet_length(text)
    return (size > _MAX_NAME_LENGTH) | (size > _MAX_NUMBER_LENGTH) & text.rlike(
        f"{many_brackets}|{long_number}"
    )


def fit_to_parser_limits(text: Column, sentinel: Column) -> Column:
    """Rewrite JSON text as ``[value, sentinel, overflow]`` so that it fits Spark's parser limits.

    The result parses if and only if ``text`` is a single valid JSON value.

    Every 500 nesting levels, the subtree is moved to the ``overflow`` object and replaced by a numeric
    reference ID. Oversized keys are moved the same way and replaced by their ID as a string. Both are
    still validated by the parser and can be looked up. Oversized numbers are rounded to a double, as Spark
    does for any number with more than 38 digits. Strings over 20 million bytes are replaced by null.
    """

    def make_fragment(
        layer: Column | int, position: Column, *parts: Column | str
    ) -> Column:
        content = F.concat(*(F.lit(part).cast("string") for part in parts))
        return F.struct(
            F.lit(layer).cast("int").alias("layer"),
            position.alias("place"),
            content.alias("text"),
        )

    def rewrite_tokens(source: Column) -> Column:
        tokens = source["tokens"]

        def to_fragments(depth_after: Column, position: Column) -> Column:
            token = tokens[position]
            depth = F.greatest(depth_after + token.isin("]", "}").cast("int"), F.lit(1))
            layer = F.floor(depth / _LEVELS_PER_LAYER)
            is_opening = token.isin("[", "{")
            ref_id = F.xxhash64(source["seal"], token, F.when(is_opening, position))
            is_long_key = token.rlike(rf"\A(?!{_SHORT_STRING}){_STRING}\s*+:")
            key = F.btrim(token, F.lit(f":{_WHITESPACE}"))
            moved_value = [
                make_fragment(layer - 1, position, " ", ref_id, " "),
                make_fragment(layer, position, ',"', ref_id, '":', token),
            ]
            moved_key = [
                make_fragment(layer, position, '"', ref_id, '":'),
                make_fragment(F.size(tokens), position, ',"', ref_id, '":', key),
            ]
            return (
                F.when(
                    is_opening & (depth % _LEVELS_PER_LAYER == 0), F.array(*moved_value)
                )
                .when(is_long_key, F.array(*moved_key))
                .otherwise(
                    F.array(make_fragment(layer, position, _shorten_token(token)))
                )
            )

        separator = make_fragment(0, F.size(tokens), ",", source["seal"], ',{"-":0')
        fragments = F.flatten(
            F.transform(prefix_sums(F.transform(tokens, _depth_delta)), to_fragments)
        )
        return F.array_join(
            F.sort_array(F.array_append(fragments, separator))["text"], ""
        )

    tokens = F.regexp_extract_all(
        text,
        F.lit(
            f"(?s){_SAFE_TOKENS}|{_STRING}?(?:[{_WHITESPACE}]*+:)?|{_NUMBER_CHAR}++|."
        ),
        0,
    )
    return F.concat(
        F.lit("["),
        let(F.struct(tokens.alias("tokens"), sentinel.alias("seal")), rewrite_tokens),
        F.lit("}]"),
    )


def _shorten_token(token: Column) -> Column:
    """Round an oversized number or null out an oversized string, leaving invalid tokens for the parser to reject."""
    size = F.octet_length(token)
    rounded = F.replace(
        token.try_cast("double").cast("string"), F.lit("Infinity"), F.lit("1e999")
    )
    return (
        F.when(
            (size > _MAX_NUMBER_LENGTH) & token.rlike(rf"\A{_VALID_NUMBER}\z"), rounded
        )
        .when(
            (size > _MAX_STRING_LENGTH) & token.rlike(rf"\A{_VALID_STRING}\z"), " null "
        )
        .otherwise(token)
    )


def _depth_delta(token: Column) -> Column:
    return F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
