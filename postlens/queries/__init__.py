"""Predefined queries. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Queries that wrap a job with outputs run the whole job in scratch space and return its main
result. To persist those outputs, call the job in ``postlens.plans`` or ``postlens.streaming`` with
your own output directory.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from postlens.queries import analysis, discovery, exports, master, pages, streams


def sql_text(name: str) -> str:
    """Return the DuckDB SQL for the named query, which serves as an independent reference implementation.

    Each ``{{other}}`` placeholder is expanded to the SQL of that query, as a subquery.
    """
    template = (
        files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{sql_text(match[1])})", template)
