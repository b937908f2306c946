"""Maintenance jobs that separate valid stored data from rows that need manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.master_upkeep import compact, map_to_surviving_rows, with_issues
from postlens.operators.search import (
    get_search_failures,
    explode_search_hits,
    with_hits,
)
from postlens.plans.parallel import run_concurrently
from postlens.scratch import materialize
from postlens.site import DEFAULT_SITE, Site
from postlens.sources.record_files import read_records
from postlens.sources.versions import publish_table


def publish_tables(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Publish the tables concurrently, each under its name in ``output_dir``, and read them back."""
    writes = [
        lambda name=name: publish_table(tables[name], f"{output_dir}/{name}").read()
        for name in tables
    ]
    return run_concurrently(next(iter(tables.values())).sparkSession, *writes)


def flatten_searches(responses: DataFrame, output_dir: str) -> DataFrame:
    """Flatten stored search responses into the ``hits`` and ``failures`` tables and return the hits."""
    parsed_responses = materialize(with_hits(responses))
    hits, _ = publish_tables(
        output_dir,
        hits=explode_search_hits(parsed_responses),
        failures=get_search_failures(parsed_responses),
    )
    return hits


def load_record_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Load legacy record files into the ``records`` and ``quarantine`` tables and return all rows with their status."""
    rows = materialize(read_records(files))
    is_valid = F.col("status") == "ok"
    typed_records = rows.drop("reason", "rejected_text")
    quarantined = rows.where(~is_valid).select(
        "file_name", "pos", "status", "reason", "rejected_text"
    )
    publish_tables(
        output_dir,
        records=typed_records.where(is_valid).drop("status"),
        quarantine=quarantined,
    )
    return typed_records


def audit_master(
    master: DataFrame, output_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Validate the master, split it into the ``sound`` and ``flagged`` tables and return one row per issue."""
    validated = materialize(with_issues(master, site))
    has_issues = F.size("issues") > 0
    _, flagged = publish_tables(
        output_dir,
        sound=validated.where(~has_issues).drop("issues"),
        flagged=validated.where(has_issues),
    )
    return flagged.select("row_no", F.explode("issues").alias("issue"), "url")


def compact_master(master: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``compacted`` table. Also write ``row_map``, which maps old rows to surviving rows."""
    compacted, _ = publish_tables(
        output_dir, compacted=compact(master), row_map=map_to_surviving_rows(master)
    )
    return compacted
