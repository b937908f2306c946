"""Word, symbol and repetition counts used by the text quality rules."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.buffers import (
    count_marked_per_row,
    extract_masked_runs,
    portions,
    unpack_strings,
)
from postlens.llm.documents import text_or_empty

TEXT_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"

_BYTES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTES, list(b" \t\n\x0b\x0c\r"))
_IS_SYMBOL = np.isin(_BYTES, list(SYMBOLS))
_IS_CONTINUATION_BYTE = _BYTES >> 6 == 0b10
_CHUNK_BYTES = 1 << 19


def with_text_counts(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``TEXT_COUNTS`` computed over the full text, without a shuffle.

    Words are delimited by ASCII whitespace and lines by line feeds.

    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_lines``: number of non-blank lines; ``n_dup_lines``: how many of them duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a repeated trigram, including its first occurrence.

    All counts are 0 for null text.
    """
    passthrough = df.drop("text")
    schema = ", ".join(
        [passthrough.schema.toDDL(), *(f"{name} bigint" for name in TEXT_COUNTS)]
    )
    return df.withColumn("text", text_or_empty().cast("binary")).mapInArrow(
        _count_batches, schema
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, "text", _CHUNK_BYTES):
        counts = count_texts(*unpack_strings(batch["text"]))
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            dict(zip(passthrough.column_names, passthrough.columns)) | counts
        )


def count_texts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Compute ``TEXT_COUNTS`` for each text in a concatenated UTF-8 buffer, comparing words and lines bytewise."""

    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(offsets) - 1)

    is_whitespace = _IS_WHITESPACE[data]
    words, word_text_ids = extract_masked_runs(data, offsets, ~is_whitespace)
    lines, line_text_ids = extract_masked_runs(data, offsets, data != ord("\n"))
    line_data, line_offsets = unpack_strings(lines)
    has_word = count_marked_per_row(_IS_WHITESPACE[line_data], line_offsets) < np.diff(
        line_offsets
    )
    line_text_ids = line_text_ids[has_word]
    _, first_indices = np.unique(
        _encode_pairs(line_text_ids, _factorize(lines)[has_word]), return_index=True
    )
    return {
        "n_words": count_per_text(word_text_ids),
        "word_chars": np.diff(offsets)
        - count_marked_per_row(is_whitespace | _IS_CONTINUATION_BYTE[data], offsets),
        "n_symbols": count_marked_per_row(_IS_SYMBOL[data], offsets),
        "n_lines": count_per_text(line_text_ids),
        "n_dup_lines": count_per_text(line_text_ids)
        - count_per_text(line_text_ids[first_indices]),
        "n_repeat_words": count_per_text(
            word_text_ids[_in_repeated_trigram(_factorize(words), word_text_ids)]
        ),
    }


def _in_repeated_trigram(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_ids = _factorize(
        _encode_pairs(
            _encode_pairs(text_ids[starts], word_ids[starts]), word_ids[starts + 1]
        )
    )
    trigram_ids = _factorize(_encode_pairs(bigram_ids, word_ids[starts + 2]))
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[repeat_starts[:, None] + np.arange(3)] = True
    return is_covered


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as dense integer ids, one id per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left * (right.max(initial=0) + 1) + right
