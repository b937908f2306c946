"""Helpers for building and collecting small test DataFrames."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = "key row hash group count size copies node origin rank block score chat shard leads a.b".split()


def make_df(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns plus ``CONFLICTING_COLUMNS``, padding short rows with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, source, lang, n_chars) tuples."""
    string_type = pa.string()
    return make_df(
        spark,
        rows,
        doc_id=pa.int64(),
        text=string_type,
        source=string_type,
        lang=string_type,
        n_chars=pa.int64(),
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def generate_text(seed: int, words: int) -> str:
    """Generate seeded random text with the given number of words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po ve du é ß".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
