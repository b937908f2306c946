"""Mix sources to target weights using Pareto order sampling.

The ranking follows B. Rosén, "On sampling with probability proportional to size" (1997).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.binding import with_column_once
from postlens.llm.documents import WHITESPACE, document_key, repeat_rows, text_or_empty
from postlens.llm.steps import checkpoint_step
from postlens.operators.joins import lookup_join, split_by_requests
from postlens.operators.ordering import number_rows

# Word count at which the default preference is 0.5.
_MIDPOINT_WORD_COUNT = 300
_CLASSES_PER_DOUBLING = 2
# Estimated size of a broadcast cutoff row, excluding the source name, which it stores twice.
_CUTOFF_BYTES = 256


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(f"[^{WHITESPACE}]+")).cast("bigint")


def cyclic_source_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, cycling ``pattern`` over the sources in code-point order, nulls last."""
    ranked = number_rows(
        checkpoint_step(docs.select(_source_join_key()).distinct()),
        [],
        ["origin"],
        "rank",
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    weight = weights[((F.col("rank") - 1) % len(pattern)).cast("int")]
    return ranked.select("origin.source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document that brings each ``source`` close to its target.

    The word budget is ``share`` of all words, split by the (``source``, ``weight``) rows of ``weights``.
    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed.

    Every document gets the integer part of its source's sampling rate as guaranteed copies. The probability
    of one extra copy increases with ``preference``, a value from 0 to 1 such as a quality score; the default
    favours long texts over fragments. Each source is stratified by document size. A size class has its
    sample size fixed in advance and selects the documents with the lowest ratio of random odds to inclusion
    odds. Stratification keeps the sampled word count, not just the document count, near its expected value.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``, ``target``,
    ``taken`` (sampled words), ``copies``, ``source``, ``chance`` (probability of the extra copy) and ``key``.
    The result is deterministic for the given rows and ``seed``, regardless of row order or partitioning.

    A null source is treated as its own source, and sources without a positive weight are not sampled. A null
    text has zero words and gets only the guaranteed copies. Very long documents are never split, even if the
    source then misses its target. Duplicates (same id, text and source) are sampled together, and ties go to
    the smaller id. A null preference counts as 0. Other columns are ignored, and empty input returns no rows.
    """
    sized = checkpoint_step(_prepare_sampling_rows(docs, preference))
    copy_counts = _draw_sample(sized, weights, share, max_copies, seed).select(
        "key", "source_size", "target", "copies", "chance"
    )
    return sized.join(copy_counts, "key").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "origin.source",
        "chance",
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from ``plan_mix``, preserving all columns."""
    return repeat_rows(docs, plan, "source")


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return the same rows as ``plan_mix`` followed by ``apply_mix``, selecting them map-side.

    A size class's sample is a prefix of its ranking, so the last selected entry serves as a cutoff. Each
    document's odds ratio is recomputed and compared with that cutoff, which avoids shuffling the text.
    Text is shuffled only if the cutoffs exceed ``broadcast_bytes``, which takes thousands of sources, or if a
    Bloom filter flags the row as a possible duplicate, since its group's size cannot be derived from one row.

    Nulls, empty and very long texts, ties, duplicates and empty input are handled as in ``plan_mix``. All columns
    are preserved, whatever their names. ``docs`` and ``preference`` must be deterministic across evaluations.
    """
    sample = checkpoint_step(
        _draw_sample(
            checkpoint_step(_prepare_sampling_rows(docs, preference)),
            weights,
            share,
            max_copies,
            seed,
        )
    )
    cutoffs = _compute_cutoffs(sample, broadcast_bytes)
    rows = _select_mix_columns(docs, preference, F.struct("*").alias("row"))
    duplicate_keys = sample.where(F.col("n_rows") > 1).select("key")
    if duplicate_keys.isEmpty():
        copy_counts = _apply_cutoffs(_with_sizes(rows, preference), cutoffs, seed)
    else:
        possible_duplicates, unique_rows = split_by_requests(
            rows, duplicate_keys, "key"
        )
        joined_counts = (
            possible_duplicates.select("key", "row")
            .join(sample, "key")
            .select("row", "copies")
        )
        copy_counts = _apply_cutoffs(
            _with_sizes(unique_rows, preference), cutoffs, seed
        ).union(joined_counts)
    return copy_counts.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _prepare_sampling_rows(docs: DataFrame, preference: Column | None) -> DataFrame:
    """Return ``key``, ``origin``, ``size`` and ``preference`` (clamped to [0, 1]) for every row."""
    return _with_sizes(_select_mix_columns(docs, preference), preference)


def _select_mix_columns(
    docs: DataFrame, preference: Column | None, *extra_cols: Column
) -> DataFrame:
    preference_col = F.lit(None) if preference is None else preference
    return docs.select(
        document_key("source"),
        _source_join_key(),
        "text",
        preference_col.cast("double").alias("preference"),
        *extra_cols,
    )


def _with_sizes(df: DataFrame, preference: Column | None) -> DataFrame:
    size = F.col("size")
    raw_preference = (
        size / (size + _MIDPOINT_WORD_COUNT)
        if preference is None
        else F.nanvl("preference", F.lit(0.0))
    )
    sized = with_column_once(df, "size", word_count(text_or_empty())).drop("text")
    return sized.withColumn(
        "preference", F.least(F.greatest(raw_preference, F.lit(0.0)), F.lit(1.0))
    )


def _draw_sample(
    sized: DataFrame, weights: DataFrame, share: float, max_copies: int, seed: int
) -> DataFrame:
    """Return one row per ``key`` with ``copies`` and the intermediate columns used to compute it."""
    units = sized.groupBy("key", "origin").agg(
        F.sum("size").alias("words"),
        F.max("preference").alias("liked"),
        F.count("*").alias("n_rows"),
    )
    sources = _compute_source_targets(units, weights, share, max_copies)
    scored = checkpoint_step(
        _with_inclusion_probabilities(
            lookup_join(units, sources, ["origin"], "inner"), seed
        )
    )
    ranked = number_rows(
        scored, ["origin", "size_class"], ["odds_ratio", "key"], "rank"
    )
    with_sample_sizes = lookup_join(
        ranked, _allocate_sample_sizes(scored), ["size_class", "origin"], "inner"
    )
    return with_sample_sizes.withColumn(
        "copies", F.col("certain") + (F.col("rank") <= F.col("sample_size")).cast("int")
    )


def _compute_cutoffs(sample: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Return the source statistics and last selected entry (null if none) per source and size class."""
    last_selected = F.max(
        F.when(F.col("copies") > F.col("certain"), F.struct("odds_ratio", "key"))
    )
    size_classes = sample.groupBy(
        "origin", "size_class", "source_size", "target", "usually_liked"
    )
    cutoffs = checkpoint_step(size_classes.agg(last_selected.alias("cutoff")))
    estimated_bytes = cutoffs.agg(
        F.sum(_CUTOFF_BYTES + 2 * F.zeroifnull(F.octet_length("origin.source")))
    ).first()[0]
    return (
        F.broadcast(cutoffs) if (estimated_bytes or 0) <= broadcast_bytes else cutoffs
    )


def _apply_cutoffs(sized: DataFrame, cutoffs: DataFrame, seed: int) -> DataFrame:
    """Return ``row`` and ``copies`` based on the cutoffs. Input rows must have unique keys."""
    units = sized.withColumnsRenamed({"size": "words", "preference": "liked"})
    scored = _with_inclusion_probabilities(
        units.withColumn("size_class", _size_class()).join(
            cutoffs, ["size_class", "origin"]
        ),
        seed,
    )
    is_selected = F.struct("odds_ratio", "key") <= F.col("cutoff")
    return scored.select(
        "row",
        (F.col("certain") + F.zeroifnull(is_selected.cast("int"))).alias("copies"),
    )


def _size_class() -> Column:
    return F.ceil(_CLASSES_PER_DOUBLING * F.log2(F.col("words") + 1))


def _source_join_key() -> Column:
    """Build a null-safe join key for ``source`` that sorts nulls last."""
    source = F.col("source").cast("string")
    return F.struct(F.isnull(source).alias("unnamed"), source.alias("source")).alias(
        "origin"
    )


def _deterministic_sum(amount: Column) -> Column:
    """Sum as decimals, because a floating-point sum depends on row order."""
    return F.sum(amount.cast("decimal(28, 9)")).cast("double")


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    totals = units.groupBy("origin").agg(
        F.sum("words").alias("source_size"),
        F.try_divide(
            _deterministic_sum(F.col("words") * F.col("liked")), F.sum("words")
        ).alias("usually_liked"),
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = checkpoint_step(totals.join(source_weights, "origin", "left"))
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * max_copies

    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * share - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        next_level_expr = F.try_divide(
            remaining_budget, _deterministic_sum(F.when(~is_capped, weight))
        )
        capped_count, next_level = sources.agg(
            F.count_if(is_capped), next_level_expr
        ).first()
        if capped_count <= prev_capped_count or next_level is None:
            return sources.withColumn("target", F.least(weight * level, cap)).drop(
                "weight"
            )
        level = next_level
        prev_capped_count = capped_count


def _with_inclusion_probabilities(units: DataFrame, seed: int) -> DataFrame:
    """Add the guaranteed copies, extra-copy probability, size class and odds ratio.

    Probabilities lie in [0, 1], and their word-weighted sum equals the target left after the guaranteed copies.
    """
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    fraction = rate - F.floor(rate)
    probability = fraction + F.least(fraction, 1 - fraction) * F.zeroifnull(
        F.col("liked") - F.col("usually_liked")
    )
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 12) + 0.5) / 2**52
    return units.withColumns(
        {
            "certain": F.floor(rate).cast("int"),
            "chance": probability,
            "size_class": _size_class(),
            "odds_ratio": F.try_divide(
                uniform * (1 - probability), (1 - uniform) * probability
            ),
        }
    ).drop("liked")


def _allocate_sample_sizes(scored: DataFrame) -> DataFrame:
    """Round each size class's expected sample size, carrying the rounding error from longer texts to shorter ones.

    Sizes fit in 63 bits, so a source has at most 127 classes.
    """
    size_classes = scored.groupBy("origin", "size_class").agg(
        F.count("*").alias("members"),
        (F.sum("words") / F.count("*")).alias("mean_words"),
        _deterministic_sum(F.col("words") * F.col("chance")).alias("expected_words"),
    )

    def allocate_class(acc: Column, stats: Column) -> Column:
        word_budget = acc["owed"] + stats["expected_words"]
        rounded_count = F.round(F.try_divide(word_budget, stats["mean_words"])).cast(
            "bigint"
        )
        count = F.least(F.greatest(rounded_count, F.lit(0)), stats["members"])
        allocation = F.struct(
            stats["size_class"].alias("size_class"), count.alias("sample_size")
        )
        return F.struct(
            (word_budget - count * stats["mean_words"]).alias("owed"),
            F.array_append(acc["samples"], allocation).alias("samples"),
        )

    empty_samples = F.array().cast(
        "array<struct<size_class: bigint, sample_size: bigint>>"
    )
    initial_state = F.struct(F.lit(0.0).alias("owed"), empty_samples.alias("samples"))
    longest_first = F.sort_array(
        F.collect_list(F.struct(*size_classes.columns[1:])), asc=False
    )
    allocations = size_classes.groupBy("origin").agg(
        F.aggregate(longest_first, initial_state, allocate_class).alias("settled")
    )
    return allocations.select("origin", F.inline("settled.samples"))
