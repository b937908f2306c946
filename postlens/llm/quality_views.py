"""Feature extraction for the two co-training views. One uses only the text, the other only the metadata.

All features lie roughly in [-1, 1], so no corpus statistics are needed to scale them.
"""

import math
import operator
import string
from collections import Counter

import numpy as np
import xxhash

from postlens.llm.lexicon import Lexicon

_SOURCE_SLOTS = 48
_LANGUAGE_SLOTS = 16
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    *string.punctuation,
)
_CLASS_OF_BYTE = np.array(
    [
        [chr(byte) in chars for chars in _BYTE_CLASSES] + [byte > 127]
        for byte in range(256)
    ],
    float,
)


def extract_content_features(
    text: bytes, lexicon: Lexicon, training_label: int | None = None
) -> np.ndarray:
    """Return character class ratios, word repetition and length statistics, and n-gram features from ``lexicon``."""
    class_ratios = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _CLASS_OF_BYTE
        / max(len(text), 1)
    )
    words = text.lower().split()
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    length_histogram = np.bincount(
        np.fromiter(map(len, words), np.int64, len(words)).clip(max=20), minlength=21
    )
    word_features = [
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        *np.add.reduceat(length_histogram, [0, 4, 8, 13, 20]) / n_words,
    ]
    return np.concatenate(
        [np.sqrt(class_ratios), word_features, lexicon.describe(text, training_label)],
        dtype=np.float32,
    )


def randomize_letters(text: bytes) -> bytes:
    """Replace lowercase ASCII letters with random ones, producing gibberish with the structure of prose."""
    data = np.frombuffer(text, np.uint8)
    letters = np.random.default_rng(len(text)).integers(
        ord("a"), ord("z"), len(data), np.uint8, endpoint=True
    )
    return np.where((data >= ord("a")) & (data <= ord("z")), letters, data).tobytes()


def extract_metadata_features(
    source: str | None, language: str | None, size: int | None
) -> np.ndarray:
    """Encode a document's source, language and reported size as a feature vector."""
    log_size = math.log10(1 + max(size or 0, 0))
    size_features = [
        size is None,
        *(min(max(log_size - exponent, 0), 1) for exponent in range(1, 6)),
    ]
    categorical_features = [
        _one_hot(source, _SOURCE_SLOTS),
        _one_hot(language, _LANGUAGE_SLOTS),
    ]
    return np.concatenate([size_features, *categorical_features], dtype=np.float32)


def _one_hot(category: str | None, n_buckets: int) -> np.ndarray:
    """Return a hashed one-hot encoding, scaled down so that it takes many examples to penalise a source."""
    encoding = np.zeros(n_buckets)
    if category is not None:
        encoding[xxhash.xxh3_64_intdigest(category.encode()) % n_buckets] = 0.05
    return encoding
