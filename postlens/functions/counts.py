"""Parsing of like, comment and repost counts from pages and record files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.binding import let
from postlens.functions.json_values import Json
from postlens.functions.text import SPACE, WORD_CHARACTER, strip

COUNTS = ("likes", "comments", "reposts")


def parse_display_count(text: Column) -> Column:
    """Parse a human-readable count such as ``1,234``, ``1.2K`` or ``about 45``; return null if invalid.

    K and M suffixes are scaled in floating point and then truncated, so ``4.1M`` becomes 4099999.
    Any other text falls back to its first sequence of digits.
    """

    def parse(cleaned: Column) -> Column:
        multiplier = (
            F.when(cleaned.rlike("[Kk]"), 1e3)
            .when(cleaned.rlike("[Mm]"), 1e6)
            .otherwise(1.0)
        )
        scaled = F.btrim(cleaned, F.lit("KkMm")).try_cast("double") * multiplier
        scaled_count = F.when(scaled < 2.0**63, scaled.try_cast("bigint"))
        first_digits = F.regexp_substr(cleaned, F.lit("[0-9]+")).try_cast("bigint")
        return F.when(cleaned.rlike(r"\A[0-9.]++[KkMm]?\z"), scaled_count).otherwise(
            first_digits
        )

    return let(F.translate(strip(text), ",\xa0", ""), parse)


def extract_count(text: Column, label: str) -> Column:
    """Extract the first count followed by ``label`` or its plural, as in ``12 likes``."""
    pattern = rf"(?<![0-9,.])([0-9,.]++[KkMm]?){SPACE}++{label}s?(?!{WORD_CHARACTER})"
    return parse_display_count(F.regexp_extract(text, pattern, 1))


def parse_stored_count(node: Json) -> Column:
    """Parse a count from a record file, truncating a number or plain decimal string; otherwise return null."""
    integer_part = F.regexp_extract(node.string(), r"\A([+-]?[0-9]+)(?:\.[0-9]*)?\z", 1)
    return F.coalesce(node.truncated(), integer_part.try_cast("bigint"))


def zero_filled(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces nulls with 0 in the given columns."""
    return {name: F.zeroifnull(name) for name in names}


def engagement() -> Column:
    """Sum likes, comments and reposts, treating nulls as 0; return null on 64-bit overflow."""
    likes, comments, reposts = zero_filled(*COUNTS).values()
    return F.try_add(F.try_add(likes, comments), reposts)
