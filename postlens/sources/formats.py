"""Output file formats, with the options needed for a lossless round trip."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options to use for both writing and reading."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader that fails on malformed, corrupt or missing files, regardless of session settings."""
        strict_options = {
            "mode": "FAILFAST",
            "ignoreCorruptFiles": "false",
            "ignoreMissingFiles": "false",
        }
        return spark.read.format(self.name).options(**self.options, **strict_options)

    def write(self, df: DataFrame, path: str, *partition_by: str) -> None:
        """Write to a path that does not exist yet. Skip the ``_SUCCESS`` marker, since nothing relies on it."""
        options = {
            **self.options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        df.write.format(self.name).options(**options).partitionBy(*partition_by).save(
            path
        )


PARQUET = FileFormat("parquet")

JSON_LINES = FileFormat(
    "json",
    {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "maxStringLen": str(2**31 - 1),
    },
)

# For pages and full records, which are large and repetitive. These formats can read files with any compression codec.
COMPRESSED_PARQUET = FileFormat("parquet", {"compression": "zstd"})
COMPRESSED_JSON_LINES = FileFormat(
    "json",
    {**JSON_LINES.options, "compression": "gzip", "zlib.compress.level": "THREE"},
)

CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "unescapedQuoteHandling": "RAISE_ERROR",
        "enforceSchema": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        # Spreadsheet programs open about a million rows at most.
        "maxRecordsPerFile": "1000000",
    },
)
