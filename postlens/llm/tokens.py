"""Batch tokenization that produces the same ids as the ``tokenizers`` library, without adding special tokens."""

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from postlens.llm.buffers import sizes_to_offsets, pack_binary_array, unpack_strings

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# tiktoken's runtime and stack usage scale poorly for words longer than this many bytes.
_LONG_WORD_THRESHOLD = 512


@dataclass(frozen=True)
class Encoder:
    """Generic encoder for any tokenizer, defined by the contents of its ``tokenizers`` JSON file."""

    definition: str

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The lazily loaded tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be non-null."""
        ids = [self._encode_text(text.as_py()) for text in texts]
        return np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


@dataclass(frozen=True)
class WordwiseEncoder(Encoder):
    """Encoder for plain byte-level BPE that produces the same ids about ten times as fast.

    These tokenizers never merge a non-whitespace character with a following space. Texts are split at
    those boundaries, and each distinct word is encoded only once, using tiktoken with the file's vocabulary.
    """

    ranks: dict[bytes, int]
    special: dict[str, int]

    @cached_property
    def merger(self) -> tiktoken.Encoding:
        """The lazily built tiktoken encoding for this vocabulary."""
        return tiktoken.Encoding(
            "wordwise",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        sizes = np.zeros(self.merger.n_vocab, np.int32)
        sizes[list(self.ranks.values())] = list(map(len, self.ranks))
        sizes[list(self.special.values())] = [
            len(name.encode()) for name in self.special
        ]
        return sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = unpack_strings(texts)
        if not len(data):
            return np.zeros(0, np.uint32), offsets
        is_boundary = _find_word_starts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(*unpack_strings(words.dictionary)).take(
            words.indices
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> pa.LargeListArray:
        """Encode words in batches, starting a new batch wherever a token could span two adjacent words."""
        is_long = np.diff(offsets) > _LONG_WORD_THRESHOLD
        is_batch_boundary = (
            ~_find_word_starts(data)[offsets]
            | np.append(is_long, True)
            | np.append(True, is_long)
        )
        encoded_batches = []
        for start, stop in pairwise(np.flatnonzero(is_batch_boundary).tolist()):
            text = str(data[offsets[start] : offsets[stop]].data, "utf-8")
            if is_long[start]:
                encoded_batches.append(self._encode_text(text))
            else:
                encoded_batches.append(
                    self.merger.encode_to_numpy(
                        text, allowed_special="all", disallowed_special=()
                    )
                )
        ids = np.concatenate(encoded_batches)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets), ids
        )


def load_encoder(tokenizer_file: str) -> Encoder:
    """Load a local ``tokenizers`` file. The encoder is serializable, so executors do not need the file."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    if not _is_plain_byte_bpe(config):
        return Encoder(definition)
    # The file stores printable Latin-1 bytes as themselves and maps all other bytes to code points from 256 up.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(
            (byte for byte in range(256) if byte not in printable_bytes), start=256
        )
    )
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocab = config["model"]["vocab"].items()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocab
        if token not in special
    }
    return WordwiseEncoder(definition, ranks, special)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for byte-level BPE that uses only the standard split pattern and applies merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_options = chain(
        (
            config["normalizer"],
            pre_tokenizer["add_prefix_space"],
            not pre_tokenizer.get("use_regex", True),
        ),
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        (
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        (" " in token["content"] for token in added_tokens),
    )
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    bpe_vocab = model["vocab"].keys() - {token["content"] for token in added_tokens}
    return (
        not any(unsupported_options)
        and merge_ids == sorted(set(merge_ids))
        and len(bpe_vocab) == 256 + len(merge_ids)
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking spaces that follow known non-whitespace."""
    ends_non_whitespace = data > 0x20
    non_ascii_indices = np.flatnonzero(data > 0x7F)
    ends_non_whitespace[non_ascii_indices] = ~np.isin(
        data[non_ascii_indices - 1], _UNICODE_SPACE_BYTES
    )
    return np.concatenate(
        [[False], ends_non_whitespace[:-1] & (data[1:] == 0x20), [False]]
    )
