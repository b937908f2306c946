"""Document frequencies of hashed word and character n-grams in texts labelled good or bad."""

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 18
_NGRAM_TYPES = ("three bytes", "word", "pair of words")
# An extra bucket, incremented for every text, holds the document count.
_DOC_COUNT_BUCKET = len(_NGRAM_TYPES) << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Lexicon:
    """N-gram document frequencies, stored in ``texts`` by label (0 or 1) and hash bucket. The size is fixed at 6 MB."""

    texts: np.ndarray

    @classmethod
    def of(cls, labelled_docs: DataFrame) -> "Lexicon":
        """Build a lexicon from the n-grams in each row's full binary ``text``, counted by ``label``."""
        counts = labelled_docs.select("text", "label").mapInArrow(
            _count_document_frequencies, "label int, slot int, texts int"
        )
        totals = counts.groupBy("label", "slot").agg(F.sum("texts")).toArrow()
        label, bucket, total = (column.to_numpy() for column in totals.columns)
        doc_freqs = np.zeros((2, _DOC_COUNT_BUCKET + 1), np.float32)
        doc_freqs[label, bucket] = total
        return cls(doc_freqs)

    def describe(self, text: bytes, training_label: int | None = None) -> list[float]:
        """Compute three features per n-gram type: coverage by good texts, frequency in them, and class polarity.

        If the text was counted under ``training_label``, its own contribution is subtracted (leave-one-out)
        to avoid label leakage.
        """
        own_counts = np.float32([training_label == 0, training_label == 1])
        class_sizes = np.maximum(self.texts[:, _DOC_COUNT_BUCKET] - own_counts, 1)
        features = []
        smoothing = np.sum(1 / np.maximum(self.texts[:, _DOC_COUNT_BUCKET], 1))
        for buckets in _hash_ngrams(text):
            bad, good = (
                (self.texts[label][buckets] - own_counts[label]) / class_sizes[label]
                for label in (0, 1)
            )
            totals = (
                np.count_nonzero(good),
                np.sqrt(good).sum(),
                ((good - bad) / (good + bad + smoothing)).sum(),
            )
            features += (total / max(len(buckets), 1) for total in totals)
        return features


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the text's n-grams for each of the ``_NGRAM_TYPES``, after lower-casing A-Z."""
    words = text.lower().split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    unigrams = np.fromiter(map(crc32, words), np.uint32, len(words))
    byte_trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    bigrams = unigrams[:-1] * _HASH_MULTIPLIER + unigrams[1:]
    for type_index, ngrams in enumerate([byte_trigrams, unigrams, bigrams]):
        yield (ngrams * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)).astype(np.intp) + (
            type_index << _BUCKET_BITS
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros((2, _DOC_COUNT_BUCKET + 1), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            doc_freqs[label][
                np.concatenate([*_hash_ngrams(text), [_DOC_COUNT_BUCKET]])
            ] += 1
    labels, buckets = np.int32(np.nonzero(doc_freqs))
    yield pa.record_batch(
        {"label": labels, "slot": buckets, "texts": doc_freqs[labels, buckets]}
    )
