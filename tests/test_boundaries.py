"""Boundary cases for query rules, with hand-computed expected results. All rows are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest

from postlens import queries
from postlens.operators.companies import EVIDENCE_COLUMNS, match_companies
from tests.compare import get_formatted_plan
from tests.odd_tables import write_table

NOON = datetime(2025, 1, 1, 12)
ONE_MICROSECOND = timedelta(microseconds=1)
DEFAULTS = {
    "post_records": (
        "record_id",
        {"writer": "keyword", "parsed_at": NOON, "images": [], "raw_jsonld": []},
    ),
    "post_master": ("row_no", {"images": "[]"}),
    "page_fetches": ("fetch_id", {"fetched_url": "u", "http_status": 200, "html": ""}),
    "search_responses": (
        "response_id",
        {"query_text": "q", "requested_at": NOON, "http_status": 200},
    ),
    "campaigns": ("campaign_id", {}),
}


def minutes_after_noon(count):
    return NOON + timedelta(minutes=count)


def answer(*links):
    return {"body": json.dumps({"organic_results": [{"link": link} for link in links]})}


@pytest.mark.parametrize("other_companies", [0, 5_000])
def test_match_companies_applies_all_four_rules(table, other_companies):
    def make_byline(creator):
        return {"raw_jsonld": [json.dumps({"author": "", "creator": creator})]}

    long_name = "long " * 119 + "names"
    cases = {
        "in author": (
            {"author": "The  ACME\xa0Labs team", "content": "Acme Labs"},
            1,
            1,
        ),
        "string byline": (make_byline("acme labs"), 1, 2),
        "named byline": (make_byline({"name": "Acme Labs"}), 1, 2),
        "linked byline": (make_byline({"sameAs": "x/company/ACME-1"}), 1, 2),
        "x/posts/acme-1_hello": ({}, 1, 3),
        "opening": ({"content": "", "description": " Acme labs launches"}, 1, 4),
        "long opening": ({"content": f"{long_name} are rare"}, 2, 4),
        "almost": ({"content": long_name[:-1]}, None, None),
        "listed byline": (make_byline([{"name": "Acme Labs"}]), None, None),
        "mention": (
            {"content": "We met Acme Labs", "description": "Acme Labs"},
            None,
            None,
        ),
    }
    companies = [("Acme Labs", "acme-1"), (long_name, None), (" ", "")]
    companies += [(f"Acme Labs {n}", f"other-{n}") for n in range(other_companies)]
    company_rows = (
        {"company_id": n, "company_name": name, "slug": slug}
        for n, (name, slug) in enumerate(companies, 1)
    )
    posts_df = table(
        "post_records",
        ({"url": url, "raw_jsonld": []} | post for url, (post, *_) in cases.items()),
    )
    matches_df = match_companies(
        posts_df.select(*EVIDENCE_COLUMNS), table("tracked_companies", company_rows)
    )
    expected = [
        (url, company_id, rule) for url, (_, company_id, rule) in cases.items() if rule
    ]
    assert sorted(
        matches_df.select("url", "company_id", "match_rule").collect()
    ) == sorted(expected)
    substring_explodes = [
        line
        for line in get_formatted_plan(matches_df).splitlines()
        if "explode" in line and "(?=(" in line
    ]
    assert (
        len(substring_explodes) == 3
    ), "only names, byline addresses and the post's address"
