"""Atomic updates across multiple tables."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from postlens.schemas import Schema, conform_to_schema, to_ddl
from postlens.sources.versions import Version, VersionedTable


class TableSet:
    """Named tables in one folder. One version file lists all their parts, so readers see a consistent snapshot."""

    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, Schema]):
        self.versions = VersionedTable(spark, path)
        self.schemas = schemas

    def parts(self, name: str, version: Version) -> list[str]:
        """Return the parts that make up one table in a version."""
        return version.facts.get("tables", {}).get(name, [])

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """Read the given parts of a table, by default those of the current version."""
        parts = self.parts(name, self.versions.current()) if parts is None else parts
        table = VersionedTable(
            self.versions.spark, self.versions.folder.path, to_ddl(self.schemas[name])
        )
        return table.read(Version(parts=parts))

    def write(self, name: str, df: DataFrame, base: Version) -> list[str]:
        """Write a table's rows for the version after ``base`` and return the new parts, without publishing."""
        return self.versions.draft(
            conform_to_schema(df, self.schemas[name]), base
        ).parts

    def publish(
        self, base: Version, tables: Mapping[str, list[str]], **notes: object
    ) -> None:
        """Publish the given parts as each table's contents. Raises ``FileExistsError`` if ``base`` is stale."""
        parts = [part for table_parts in tables.values() for part in table_parts]
        self.versions.publish(
            replace(
                base.followed_by(parts), notes=notes, facts={"tables": dict(tables)}
            )
        )
