"""Format-preserving pseudonymisation of PII: personal numbers, dates and addresses."""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from postlens.llm.feistel import Permutation
from postlens.llm.personal_formats import FORMATS, VALUE_START_BOUNDARY

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})
_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in FORMATS.items()
)
_PII_REGEX = re.compile(f"{VALUE_START_BOUNDARY}(?:{_PII_PATTERN})", re.ASCII)


def pseudonymise(
    docs: DataFrame, key: bytes, kinds: Iterable[str] = tuple(FORMATS)
) -> DataFrame:
    """Replace each valid PII value in ``text`` with another valid value in the same format.

    Card numbers are validated with the Luhn check, IBANs by checksum, social security numbers by the issuing
    rules, IPv4 addresses by range, and dates against the calendar for 1900 to 2099. Phone numbers and email
    addresses must be well formed. Invalid values are left unchanged. Only dates with an English
    month name or without leading zeros can change in length.

    The replacement is a permutation keyed by the secret ``key``. Equal values get equal pseudonyms across
    documents and runs, regardless of separators; distinct values never collide; and no value maps to
    itself. No lookup table or shuffle is needed.

    Returns all input rows and columns with the updated ``text``, its ``spans`` (kind, start and exclusive end,
    in code points) and ``n_replaced``. Existing ``spans`` and ``n_replaced`` columns are overwritten. Null text
    stays null and has no spans, and long texts are not truncated. If two formats match at the same position,
    the first in ``FORMATS`` takes precedence. Rows are processed independently, so null ids, duplicate rows
    and empty inputs pass through.
    """
    return _apply_permutation(docs, Permutation(key), kinds)


def restore(
    docs: DataFrame, key: bytes, kinds: Iterable[str] = tuple(FORMATS)
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and kinds.

    A date's format is inferred from its pseudonym, which can be ambiguous: "May" could be a full or abbreviated
    month name, and numbers of 10 or more do not reveal zero padding. A card number in groups of four digits that
    directly follows another such group is misparsed one time in ten, when those digits also pass validation.
    """
    return _apply_permutation(docs, Permutation(key, step=-1), kinds)


def _apply_permutation(
    docs: DataFrame, permutation: Permutation, kinds: Iterable[str]
) -> DataFrame:
    if not permutation.key:
        raise ValueError("Pseudonyms need a key")
    result = _replace_pii(F.col("text").cast("string"), permutation, kinds)
    spans = result["spans"]
    output_columns = {
        "text": F.coalesce(result["text"], "text"),
        "n_replaced": F.size(spans),
        "spans": spans,
    }
    return docs.withColumns(output_columns)


def _replace_pii(
    text: Column, permutation: Permutation, kinds: Iterable[str]
) -> Column:
    """Return a struct of the new text and replaced spans. The text is null if unchanged, to avoid serialising it."""
    selected_kinds = set(kinds)
    if unknown_kinds := selected_kinds - FORMATS.keys():
        raise ValueError(f"Unknown kinds of personal values: {sorted(unknown_kinds)}")

    def replace_matches(text: str) -> dict:
        parts = []
        spans = []
        last_end = 0
        length_delta = 0
        for match, replacement in _find_valid_matches(text, permutation):
            if match.lastgroup in selected_kinds:
                start = match.start() + length_delta
                spans.append((match.lastgroup, start, start + len(replacement)))
                parts += text[last_end : match.start()], replacement
                last_end = match.end()
                length_delta = length_delta + len(replacement) - len(match[0])
        return {
            "text": "".join([*parts, text[last_end:]]) if spans else None,
            "spans": spans,
        }

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def replace_pii_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
            results = (
                replace_matches(text.as_py() if is_candidate else "")
                for text, is_candidate in zip(texts, candidate_mask)
            )
            yield pa.array(results, _RESULT_TYPE)

    return replace_pii_udf(text)


def _find_valid_matches(
    text: str, permutation: Permutation
) -> Iterator[tuple[re.Match, str]]:
    """Yield each valid match with its replacement. An invalid match may overlap a valid one."""
    position = 0
    while match := _PII_REGEX.search(text, position):
        replacement = FORMATS[match.lastgroup][1](match[0], permutation)
        position = match.end() if replacement else match.start() + 1
        if replacement:
            yield match, replacement
