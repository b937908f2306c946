"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All but the
last return document rows with every input column preserved, regardless of its name. See the docstring of each
stage's operator for how null ids and texts, ties, duplicate rows and empty tables are handled. Long texts
are never truncated: only the last stage splits them into chunks, and it keeps every chunk.
"""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from postlens.llm.exact_dedup import drop_duplicates
from postlens.llm.quality import drop_low_quality
from postlens.llm.queries import apply_source_mix, pack_with_checksums, read_input
from postlens.llm.simhash import drop_near_duplicates
from postlens.llm.steps import checkpoint_and_clean_up
from postlens.session import temporary_default_settings

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_small_batches(stage: Stage) -> Stage:
    """Run a stage with small Arrow batches, as Python workers are reused across stages and retain peak memory."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with temporary_default_settings(
            spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
        ):
            return stage(spark, docs, sf_dir)

    return wrapper


@with_small_batches
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by the classifier co-trained on the ``labels`` table."""
    return drop_low_quality(docs, read_input(spark, sf_dir, "labels"))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep a single row with the smallest id, even if rows repeat."""
    return drop_duplicates(docs)


@with_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per connected component of SimHashes within Hamming distance 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep their id."""
    return apply_source_mix(docs)


@with_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row, including duplicates, into sequences of at most 2,048 tokens."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet.

    Each stage's intermediate data is released before the next stage starts.
    """
    docs = read_input(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        docs = checkpoint_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
