"""URL patterns and search query templates for the site that hosts the posts."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search query templates by name. {site} is the site's domain; the other fields are filled per row.
QUERY_TEMPLATES = {
    "posts": 'site:{site}/posts "{term}"',
    "feed": 'site:{site}/feed/update "{term}"',
    "company_page": "site:{site}/company/{slug}",
    "on_company_page": 'site:{site}/company/{slug} "{term}"',
    "linking_company_page": 'site:{site}/posts "{site}/company/{slug}" "{term}"',
    "posts_naming_company": 'site:{site}/posts "{term}" "{company}"',
    "feed_naming_company": 'site:{site}/feed/update "{term}" "{company}"',
    "slug_lookup": 'site:{site}/company "{company}"',
}

# URL substrings that distinguish a post from a profile or a sign-in page.
POST_MARKERS = ("/posts/", "/feed/update/", "/activity:", "/activity/")


@dataclass(frozen=True)
class Site:
    """A site identified by its domain. All URL checks are case-sensitive substring matches."""

    domain: str
    post_markers: tuple[str, ...] = POST_MARKERS

    def hosts(self, url: Column) -> Column:
        """Check whether the URL contains the site's domain."""
        return url.contains(self.domain)

    def is_post(self, url: Column) -> Column:
        """Check whether the URL points to a post on the site."""
        return self.hosts(url) & url.rlike("|".join(map(re.escape, self.post_markers)))

    def is_company_page(self, url: Column) -> Column:
        """Check whether the URL is under the site's company path."""
        return url.contains(f"{self.domain}/company")

    def query(self, template_name: str, **fields: Column) -> Column:
        """Build a search query from a template, substituting ``fields`` without escaping."""
        placeholders = {
            name: f"%{position}$s"
            for position, name in enumerate(["site", *fields], start=1)
        }
        query_format = QUERY_TEMPLATES[template_name].format(**placeholders)
        return F.format_string(query_format, F.lit(self.domain), *fields.values())

    def query_start(self, template_name: str) -> str:
        """Return the prefix shared by all queries built from a template."""
        return (
            QUERY_TEMPLATES[template_name]
            .replace("{site}", self.domain)
            .partition("{")[0]
        )


DEFAULT_SITE = Site("social.example")
