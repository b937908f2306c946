"""Column functions for parsing URLs. Values are not decoded or normalized unless stated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.text import non_empty, replace_each

# Path template for an archived page, formatted with its record key.
ARCHIVE_FILE = "html_temp/%s.html"


def record_key(address: Column) -> Column:
    """Return the filename-safe key used to store a URL's page and record."""
    return replace_each(address, ("https://", ""), ("http://", ""), ("/", "_"))


def archive_file(address: Column) -> Column:
    """Return the path that records use to reference a URL's archived page."""
    return F.format_string(ARCHIVE_FILE, record_key(address))


def _path(url: Column) -> Column:
    return F.regexp_extract(url, r"\A(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)


def slug_after_company(url: Column) -> Column:
    """Return the path segment after the first ``company`` segment, or null."""
    return non_empty(F.regexp_extract(_path(url), r"(?:\A|/)company/+([^/]+)", 1))


def company_slug(url: Column) -> Column:
    """Return the segment after ``company``, falling back to the last path segment, or null."""
    last_segment = F.substring_index(F.btrim(_path(url), F.lit("/")), "/", -1)
    return F.coalesce(slug_after_company(url), non_empty(last_segment))


def activity_id(url: Column) -> Column:
    """Return the numeric activity ID from any form of post URL, or null."""
    return non_empty(F.regexp_extract(url, "activity[-:/]([0-9]+)", 1))


def link_host(url: Column) -> Column:
    """Return the lowercase host of an HTTP(S) URL without the ``www.`` prefix, or null."""
    return non_empty(
        F.lower(F.regexp_extract(url, r"(?i)\Ahttps?://(?:www\.)?+([^/?#:]*)", 1))
    )
