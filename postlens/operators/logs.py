"""Lookups against the search and page fetch logs, used in place of live service calls."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.id_filter import IdFilter
from postlens.operators.joins import lookup_join
from postlens.operators.latest import get_latest_per_key
from postlens.operators.ordering import as_of_join
from postlens.scratch import materialize

HTTP_OK = 200
FETCH_ORDER = ("fetched_at", "fetch_id")
RESPONSE_ORDER = ("requested_at", "response_id")


def is_successful_response() -> Column:
    """Return whether a logged request succeeded with HTTP 200."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def has_page_body() -> Column:
    """Return whether a fetch succeeded with a non-null body, which may be empty."""
    return is_successful_response() & F.isnotnull("html")


def parse_distinct_pages(
    fetches: DataFrame, parse: Callable[[DataFrame], DataFrame], *columns: str | Column
) -> DataFrame:
    """Apply ``parse`` to the fetched pages and return ``fetch_id`` and ``columns``, one row per fetch.

    Log rows are deduplicated after parsing so that the HTML is never shuffled.
    """
    return (
        parse(fetches.where(has_page_body()))
        .select("fetch_id", *columns)
        .dropDuplicates(["fetch_id"])
    )


def materialize_distinct_pages(
    fetches: DataFrame, parse: Callable[[DataFrame], DataFrame], *columns: str | Column
) -> DataFrame:
    """Like ``parse_distinct_pages``, but materialize large ``columns`` without sorting or shuffling them.

    Deduplication runs on the ids alone, and the selected rows are then retrieved with an ``IdFilter``.
    """
    row_id = F.monotonically_increasing_id().alias("_row")
    pages = materialize(
        parse(fetches.where(has_page_body())).select("fetch_id", *columns, row_id)
    )
    first_row_ids = pages.groupBy("fetch_id").agg(F.min("_row").alias("_row"))
    return IdFilter.of(first_row_ids, "_row").pick(pages).drop("_row")


@dataclass(frozen=True)
class Log:
    """The successful entries of a log, looked up by ``key`` and ordered by (time, id).

    Payloads are large, so entries are selected using their narrow columns and processed without a shuffle.
    """

    entries: DataFrame
    key: str
    order: tuple[str, str]

    @classmethod
    def of_pages(cls, fetches: DataFrame) -> "Log":
        """Build a log of the fetches that returned a page."""
        pages = fetches.where(has_page_body()).select(
            "fetched_url", *FETCH_ORDER, "html"
        )
        return cls(pages, "fetched_url", FETCH_ORDER)

    @classmethod
    def of_answers(cls, responses: DataFrame) -> "Log":
        """Build a log of successful search responses, including those that cannot be parsed."""
        successful = responses.where(is_successful_response()).select(
            "query_text", *RESPONSE_ORDER, "body"
        )
        return cls(successful, "query_text", RESPONSE_ORDER)

    def where(self, condition: Column) -> "Log":
        """Return the log filtered to the keys that satisfy ``condition``."""
        return replace(self, entries=self.entries.where(condition))

    def last_of(self, requests: DataFrame) -> IdFilter:
        """Return the id of the latest entry for each key in ``requests``."""
        entry_keys = self.entries.select(self.key, F.struct(*self.order).alias("turn"))
        by_key = entry_keys.unionByName(
            requests.select(self.key), allowMissingColumns=True
        ).groupBy(self.key)
        latest = by_key.agg(
            F.max("turn").alias("turn"),
            F.bool_or(F.isnull("turn")).alias("is_requested"),
        )
        return IdFilter.of(latest.where("is_requested").select("turn.*"), self.order[1])

    def last_of_all(self) -> IdFilter:
        """Return the id of the latest entry for every key, using a single scan."""
        latest = self.entries.groupBy(self.key).agg(
            F.max(F.struct(*self.order)).alias("turn")
        )
        return IdFilter.of(latest.select("turn.*"), self.order[1])

    def read(
        self, id_filter: IdFilter, parse: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``parse`` to the entries that match ``id_filter``, including duplicates."""
        return id_filter.pick(self.entries, parse)

    def look_up(
        self,
        requests: DataFrame,
        parse: Callable[[DataFrame], DataFrame],
        as_of: str | None = None,
        pick: bool = True,
    ) -> DataFrame:
        """Left join each request to the latest parsed entry for its key; unmatched requests get nulls.

        ``parse`` processes an entry once however many requests share it, and must preserve its key, time and id.
        ``as_of`` names a timestamp column in ``requests``; if set, entries after that time are ignored.

        Set ``pick=False`` if ``parse`` is cheap and its output is small. The whole log is then parsed in
        one scan, whereas filtering to the requested entries first takes two.
        """
        time_col, id_col = self.order
        if as_of is None:
            join_keys = [self.key]
            parsed = (
                self.read(self.last_of(requests), parse)
                if pick
                else parse(self.entries)
            )
        else:
            requests = materialize(
                as_of_join(requests, self.entries, self.key, as_of, self.order).drop(
                    time_col
                )
            )
            join_keys = [self.key, id_col]
            parsed = self.read(IdFilter.of(requests, id_col), parse)
        return lookup_join(
            requests, get_latest_per_key(parsed, join_keys, self.order), join_keys
        )
