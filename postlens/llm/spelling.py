"""Group spelling variants by mapping rare words to a frequent word at edit distance 1.

Two words at edit distance 1 match exactly in either their first or second half. The vocabulary is
therefore sharded by each half, and a word is looked up only in the four shards that can contain its
neighbours, regardless of the shard count. Each shard is a bidirectional FM-index, where a search
matches one half exactly and then extends through the other half allowing one edit.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import ascii_lower
from postlens.llm.buffers import sizes_to_offsets, concat_ranges
from postlens.llm.fm_index import DELIMITER, LEFTWARDS, RIGHTWARDS, WordIndex
from postlens.llm.steps import map_parts, get_partition_count, checkpoint_step
from postlens.operators.graphs import find_roots
from postlens.operators.joins import lookup_join

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 5
SHARD_SYMBOLS = 1 << 19

_PAIRS_SCHEMA = "word string, n bigint, other string, other_n bigint"


def extract_words(docs: DataFrame, shortest: int = MIN_WORD_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``shortest`` ``LETTERS``, lowercasing A-Z.

    Texts are never truncated, and null or empty texts yield no words. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"{LETTERS}++"), 0
    )
    # A plain explode would make Spark evaluate the regex a second time to check for an empty result.
    letter_runs = docs.select("doc_id", F.explode_outer(matches).alias("run"))
    run = F.col("run")
    lowercased = F.when(F.octet_length(run) == F.length(run), F.lower(run)).otherwise(
        ascii_lower(run)
    )
    return letter_runs.where(F.length(run) >= shortest).select(
        "doc_id", lowercased.alias("word")
    )


def group_variants(
    words: DataFrame,
    shortest: int = MIN_WORD_LENGTH,
    min_count: int = 3,
    dominance: float = 2,
    shard_symbols: int = SHARD_SYMBOLS,
) -> DataFrame:
    """Count occurrences in the ``word`` column and map each word to its canonical spelling.

    Only words with at least ``shortest`` code points and ``min_count`` occurrences are included. Two words
    are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form`` is
    its most frequent neighbour (ties go to the first in code-point order), provided that neighbour is at
    least ``dominance`` times as frequent. Its ``root`` is the end of the chain of forms, or the word itself
    if it has no form.

    Returns one row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. The neighbour
    search is exhaustive at any word length. Null words and other columns are ignored, and duplicate rows
    count as additional occurrences. Empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms could lead in a circle"
        )
    word_counts = (
        words.where(F.length("word") >= shortest)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = checkpoint_step(word_counts.where(F.col("n") >= min_count))

    def build_edge(
        word_col: str, neighbour_col: str, neighbour_count_col: str
    ) -> Column:
        candidate = F.struct(
            (-F.col(neighbour_count_col)).alias("rarity"),
            F.col(neighbour_col).alias("form"),
        )
        return F.struct(F.col(word_col).alias("word"), candidate.alias("rival"))

    symmetric_edges = F.array(
        build_edge("word", "other", "other_n"), build_edge("other", "word", "n")
    )
    neighbour_stats = (
        find_single_edit_pairs(vocabulary, shard_symbols)
        .select(F.inline(symmetric_edges))
        .unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.count("rival").alias("n_near"),
            F.min("rival").alias("best"),
        )
    )
    best_count = -F.col("best.rarity")
    is_dominant = best_count >= dominance * F.col("n")
    form_columns = {
        "form": F.when(is_dominant, F.col("best.form")),
        "form_n": F.when(is_dominant, best_count),
    }
    forms = checkpoint_step(neighbour_stats.withColumns(form_columns).drop("best"))
    roots = find_roots(
        forms.select("word", "form").toDF("node", "parent")
    ).withColumnRenamed("node", "word")
    return forms.join(roots, "word").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_single_edit_pairs(
    vocabulary: DataFrame, shard_symbols: int = SHARD_SYMBOLS
) -> DataFrame:
    """Return each pair of distinct (``word``, ``n``) rows at edit distance 1 exactly once.

    ``other`` is never the longer word, since an insertion is found as a deletion in the opposite direction.
    A word's neighbours are bounded by its possible edits, so the pair count is linear in the vocabulary
    size. Each task indexes and queries about ``shard_symbols`` code points at a time.
    """
    searches = _split_oversized_buckets(_build_half_searches(vocabulary), shard_symbols)
    num_shards = get_partition_count(
        searches.agg(F.sum(_symbols())).first()[0], shard_symbols
    )
    sharded = searches.withColumn(
        "shard", F.pmod(_bucket_key(), F.lit(num_shards)).cast("int")
    )
    return map_parts(sharded, "shard", num_shards, _search_shard, _PAIRS_SCHEMA)


def _build_half_searches(vocabulary: DataFrame) -> DataFrame:
    """Build a search per word, target ``size`` (same length or one less) and half that may contain the edit."""
    length = F.length("word")
    searches = vocabulary.where(length > 0).select(
        "word", "n", F.explode(F.array(length, length - 1)).alias("size")
    )
    return _bisect_searches(
        searches.withColumns({"first": F.lit(0), "stop": F.col("size")})
    )


def _bisect_searches(searches: DataFrame) -> DataFrame:
    """Split each search in two by bisecting its range of edit positions, [``first``, ``stop``)."""
    start, stop = F.col("first"), F.col("stop")
    middle = F.shiftright(start + stop, 1)
    halves = (
        F.struct(low.alias("first"), high.alias("stop"))
        for low, high in [(start, middle), (middle, stop)]
    )
    return searches.select("word", "n", "size", F.inline(F.array(*halves))).where(
        start < stop
    )


def _split_oversized_buckets(searches: DataFrame, max_symbols: int) -> DataFrame:
    """Repeatedly bisect the searches in buckets that exceed the shard size, until none do.

    Bisecting lengthens the part of the word that must match exactly, which splits the bucket without losing
    pairs. Once a single edit position remains, the bucket size is bounded by the alphabet size.
    """
    finalized = []
    while True:
        splittable = searches.where(F.col("stop") - F.col("first") > 1).groupBy(
            _bucket_key().alias("bucket")
        )
        bucket_loads = splittable.agg(
            (F.sum(_symbols()) - F.max(_symbols())).alias("load")
        )
        oversized = checkpoint_step(bucket_loads.where(F.col("load") > max_symbols))
        if oversized.isEmpty():
            return reduce(DataFrame.union, finalized, searches)
        with_load = checkpoint_step(
            lookup_join(
                searches.withColumn("bucket", _bucket_key()), oversized, ["bucket"]
            )
        )
        finalized.append(with_load.where(F.isnull("load")).select(*searches.columns))
        searches = _bisect_searches(with_load.where(F.isnotnull("load")))


def _bucket_key() -> Column:
    """Hash everything a search must match exactly, so that it shares a key with every word it can match."""
    word, size, start, stop = map(F.col, ("word", "size", "first", "stop"))
    return F.xxhash64(
        size, start, stop, F.left(word, start), F.right(word, size - stop)
    )


def _symbols() -> Column:
    return F.length("word") + 1


def _search_shard(searches: pa.Table) -> pa.Table:
    """Index the words whose length equals their target ``size``, and run every search against that index."""
    words = searches["word"].combine_chunks().dictionary_encode()
    text, starts = _encode_with_delimiters(words.dictionary)
    word_ids = words.indices.to_numpy()
    lengths = np.diff(starts) - 1
    size, edit_start, edit_stop = (
        searches[name].to_numpy() for name in ("size", "first", "stop")
    )
    is_deletion = lengths[word_ids] > size
    indexed_ids, first_indices = np.unique(word_ids[~is_deletion], return_index=True)
    query_rows = [np.zeros(0, int)]
    match_rows = [np.zeros(0, int)]
    if len(indexed_ids):
        index = WordIndex(
            text[concat_ranges(starts[indexed_ids] - 1, lengths[indexed_ids] + 1)]
        )
        indexed_rows = np.flatnonzero(~is_deletion)[first_indices]
        midpoints = starts[word_ids] + size // 2
        edit_ranges = starts[word_ids] + np.stack(
            [edit_start, np.where(edit_stop == size, lengths[word_ids], edit_stop)]
        )
        # A search costs one step per symbol, which adds up for huge words, so skip it if no candidate has the target length.
        has_candidates = (
            np.bincount(lengths[indexed_ids], minlength=size.max() + 1)[size]
            > ~is_deletion
        )
        for direction, mask in [
            (RIGHTWARDS, edit_start >= size // 2),
            (LEFTWARDS, edit_start < size // 2),
        ]:
            active = np.flatnonzero(mask & has_candidates)
            hits, match_ids = index.search(
                text,
                midpoints[active],
                edit_ranges[:, active],
                is_deletion[active],
                direction,
            )
            query_rows.append(active[hits])
            match_rows.append(indexed_rows[match_ids])
    queries, matches = (
        searches.select(["word", "n"]).take(np.concatenate(rows))
        for rows in (query_rows, match_rows)
    )
    return pa.table(
        [*queries.columns, *matches.columns], ["word", "n", "other", "other_n"]
    )


def _encode_with_delimiters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words as symbol ids with a delimiter around each, and their start offsets plus an end offset."""
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    symbol_lookup = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)
    offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    return (
        np.insert(symbol_lookup[code_points], offsets, DELIMITER),
        offsets + np.arange(len(offsets)) + 1,
    )
