"""Column functions for cleaning, splitting and decoding text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including non-breaking spaces, as literal characters and as a regex character class.
_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE = r"[\s\x1c-\x1f\x85\p{Z}]"
LINE_BREAK = r"[\n\r\x0b\f\x1c-\x1e\x85\x{2028}\x{2029}]"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_SPACE_CHARACTERS))


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return F.isnull(non_empty(strip(text)))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def replace_each(text: Column, *replacements: tuple[str, str]) -> Column:
    """Apply literal ``(old, new)`` replacements in order."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def match_key(text: Column) -> Column:
    """Normalize a name for matching: collapse whitespace, trim and lowercase. Return null if blank."""
    return F.when(
        ~is_blank(text), F.lower(F.trim(F.regexp_replace(text, f"{SPACE}+", " ")))
    )


def split_terms(text: Column, separator: str) -> Column:
    """Split delimited text into stripped, non-blank items, in order. Null input yields an empty array."""
    items = F.transform(F.split(F.coalesce(text, F.lit("")), separator), strip)
    return F.array_remove(items, "")


def extract_hashtags(text: Column) -> Column:
    """Extract distinct hashtags, lowercased and without the leading ``#``."""
    hashtags = F.regexp_extract_all(
        text, F.lit(f"#(?<!{WORD_CHARACTER}#)({WORD_CHARACTER}+)")
    )
    return F.array_distinct(F.transform(hashtags, lambda tag: F.lower(tag)))


def extract_words(text: Column) -> Column:
    """Tokenize text into lowercase words, in order. Hashtags keep their ``#``."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"(#?{WORD_CHARACTER}+)"))


def decode_text_file(content: Column) -> Column:
    """Decode UTF-8 content, dropping invalid bytes and normalizing line endings to LF."""
    return replace_each(decode_utf8(content), ("\r\n", "\n"), ("\r", "\n"))


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 content, dropping invalid bytes."""
    text = content.cast("string")
    # Spark replaces invalid bytes with U+FFFD, so escape existing U+FFFD characters to avoid dropping them too.
    escaped = replace_each(text, ("\x01", "\x01a"), (REPLACEMENT_CHARACTER, "\x01b"))
    repaired = replace_each(
        F.make_valid_utf8(escaped),
        (REPLACEMENT_CHARACTER, ""),
        ("\x01b", REPLACEMENT_CHARACTER),
        ("\x01a", "\x01"),
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)
