"""CSV import and export for spreadsheet users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.filesystem import Location
from postlens.operators.ordering import number_rows
from postlens.schemas import MASTER_SCHEMA, Schema, conform_to_schema, to_ddl
from postlens.sources.formats import PARQUET, CSV
from postlens.sources.tables import empty_table, escape_glob_path
from postlens.sources.versions import VersionedTable, publish_table


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` as UTF-8 CSV files with a header. Empty strings become empty cells."""
    publish_table(df, path, CSV)


def write_master_csv(master: DataFrame, path: str) -> None:
    """Write the master as CSV, sorted by ``row_no``."""
    write_csv(conform_to_schema(master, MASTER_SCHEMA).orderBy("row_no"), path)


def load_master(spark: SparkSession, path: str) -> DataFrame:
    """Load a master kept outside a store: Parquet if the path ends in ``.parquet``, otherwise CSV.

    As in ``load_csv``, missing columns are null, a missing master is empty and an unreadable one raises.
    Rows without a ``row_no``, such as those added by hand, are numbered after the current maximum in file order.
    """
    if path.rstrip("/").endswith(".parquet") and Location(spark, path).exists():
        master = conform_to_schema(
            PARQUET.reader(spark).load(escape_glob_path(path)), MASTER_SCHEMA
        )
    else:
        master = load_csv(spark, path)
    unnumbered = master.where(F.isnull("row_no"))
    if unnumbered.isEmpty():
        return master
    with_position = unnumbered.withColumns(
        {"file": F.input_file_name(), "line": F.monotonically_increasing_id()}
    )
    last_row_no = master.select(F.zeroifnull(F.max("row_no"))).scalar()
    ranked = number_rows(with_position, [], ["file", "line"], "place")
    numbered = ranked.withColumn("row_no", last_row_no + F.col("place"))
    return master.where(F.isnotnull("row_no")).union(numbered.select(*MASTER_SCHEMA))


def load_csv(
    spark: SparkSession, path: str, schema: Schema = MASTER_SCHEMA
) -> DataFrame:
    """Load a table written by ``write_csv``, or a plain CSV file or folder, with the given schema.

    Columns are matched by header name; missing ones are null and unknown ones are ignored. A missing
    path yields an empty table, while unreadable input raises an error.
    """
    table = VersionedTable(spark, path)
    files = [f"{path}/{part}" for part in table.current().parts] or (
        [path] if table.holds_other_files() else []
    )
    if not files:
        return empty_table(spark, schema)
    paths = list(map(escape_glob_path, files))
    columns = CSV.reader(spark).load(paths).columns
    if "url" not in columns:
        raise ValueError(
            f"{path} is not a sheet of posts: its first line has no column 'url'"
        )
    read_schema = to_ddl({column: schema.get(column, "string") for column in columns})
    return conform_to_schema(CSV.reader(spark).load(paths, schema=read_schema), schema)
