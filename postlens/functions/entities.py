"""Decoding of HTML5 character references such as ``&amp;``, ``&copy`` and ``&#x1F310;``."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.binding import let
from postlens.functions.text import REPLACEMENT_CHARACTER, replace_each

# Spark map lookups are linear scans, so sort by code point to put common entities first.
_NAMED_ENTITIES = dict(
    sorted(
        ((name, text) for name, text in html5.items() if ";" in name),
        key=lambda kv: kv[1],
    )
)
# Legacy entity names that may omit the semicolon, longest first.
_LEGACY_ENTITY_PATTERN = "|".join(
    sorted((name for name in html5 if ";" not in name), key=len, reverse=True)
)
# HTML maps references in U+0080..U+009F to the corresponding Windows-1252 characters.
_C1_CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
_WINDOWS_1252 = "".join(
    char.encode("latin-1").decode("cp1252", "ignore") or char for char in _C1_CONTROLS
)

_NUMERIC_REFERENCE = r"\A&#(?:[0-9]+|[xX]\p{XDigit}+);?"


def decode_references(text: Column, in_attribute: bool = False) -> Column:
    """Decode each character reference once, leaving all other text unchanged.

    In an attribute, a name without a semicolon is decoded only if no letter, digit or ``=``
    follows, which keeps URLs like ``?a=1&copy=2`` intact.
    """
    legacy_pattern = rf"\A&({_LEGACY_ENTITY_PATTERN})" + (
        "(?![A-Za-z0-9=])" if in_attribute else ""
    )

    def decode_segment(segment: Column) -> Column:
        return (
            F.when(~segment.startswith("&"), segment)
            .when(segment.rlike(_NUMERIC_REFERENCE), _decode_numeric_reference(segment))
            .otherwise(_decode_named_reference(segment, legacy_pattern))
        )

    segments = F.regexp_extract_all(text, F.lit("(&[^&]*|[^&]+)"))
    needs_full_decode = replace_each(text, ("&amp;", "")).contains("&")
    decoded = F.array_join(F.transform(segments, decode_segment), "")
    return F.when(needs_full_decode, decoded).otherwise(
        replace_each(text, ("&amp;", "&"))
    )


def _decode_named_reference(segment: Column, legacy_pattern: str) -> Column:
    entity_map = F.from_json(F.lit(json.dumps(_NAMED_ENTITIES)), "map<string,string>")

    def replace_entity(name: Column) -> Column:
        lookup_key = F.concat(F.btrim(name, F.lit(";")), F.lit(";"))
        suffix = F.substr(segment, F.length(name) + 2)
        return F.when(
            name != "", F.concat(F.try_element_at(entity_map, lookup_key), suffix)
        )

    names = F.array(
        F.regexp_extract(segment, r"\A&([A-Za-z0-9]+;)", 1),
        F.regexp_extract(segment, legacy_pattern, 1),
    )
    return F.coalesce(
        F.get(F.array_compact(F.transform(names, replace_entity)), 0), segment
    )


def _decode_numeric_reference(segment: Column) -> Column:
    def decode_code_point(code_point: Column) -> Column:
        # The decoder consumes a leading byte-order mark, so prepend one to preserve an actual U+FEFF.
        utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0")))
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        decoded = F.translate(F.decode(utf32, "UTF-32"), _C1_CONTROLS, _WINDOWS_1252)
        return F.when(is_valid, decoded).otherwise(REPLACEMENT_CHARACTER)

    decimal = F.regexp_extract(segment, r"\A&#0*([0-9]{1,8})", 1)
    hexadecimal = F.conv(
        F.regexp_extract(segment, r"\A&#[xX]0*(\p{XDigit}{1,7})", 1), 16, 10
    )
    code_point = F.coalesce(hexadecimal, decimal).try_cast("int")
    return F.concat(
        let(code_point, decode_code_point),
        F.regexp_replace(segment, _NUMERIC_REFERENCE, ""),
    )
