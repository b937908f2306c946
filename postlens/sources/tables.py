"""Input tables, each stored as a Parquet file or folder ``<name>.parquet`` in the same directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from postlens.filesystem import Location
from postlens.schemas import INPUT_TABLES, Schema, conform_to_schema, to_ddl
from postlens.session import configure

# Spark does not split a scan into tasks smaller than this many bytes.
_MIN_SCAN_TASK_BYTES = 4 * 1024 * 1024


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` before expensive per-row work. It repartitions a table whose scan is too
    small to use every core, and leaves larger tables unchanged.
    """
    table = Location(configure(spark), f"{data_dir}/{name}.parquet")
    df = spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        escape_glob_path(table.path)
    )
    return repartition_if_small(df, table) if spread else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Read an input table as a stream of incoming files."""
    table = Location(configure(spark), f"{data_dir}/{name}.parquet")
    # A file stream needs a folder or a glob, so a single file is passed as a glob.
    source_path = f"{data_dir}/{{{name}.parquet}}" if table.is_file() else table.path
    reader = file_stream(spark).schema(to_ddl(INPUT_TABLES[name]))
    df = reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_path)
    return repartition_if_small(df, table) if spread else df


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips those a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(1).drop("id").limit(0), schema)


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def repartition_if_small(df: DataFrame, table: Location) -> DataFrame:
    """Repartition ``df`` if the scan of its source ``table`` is too small to use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores) if table.size() < cores * _MIN_SCAN_TASK_BYTES / 2 else df
    )
