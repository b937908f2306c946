"""Single-page extraction tests with hand-computed results. All pages are synthetic, including the malformed ones."""

import json
import random

import pytest

from postlens.operators.extraction import ExtractionMode, parse_pages, with_page_text
from postlens.operators.page_profiles import find_malformed_jsonld
from postlens.queries.pages import extract_page_text
from tests.brute_force.expected import pick
from tests.brute_force.reading import Page
from tests.compare import get_formatted_plan, collect_rows
from tests.odd_tables import HTML_FRAGMENTS


def make_jsonld_script(value):
    text = value if isinstance(value, str) else json.dumps(value)
    return f'<script type="application/ld+json">{text}</script>'


def post(**fields):
    return make_jsonld_script({"@type": "SocialMediaPosting", **fields})


def counters(action, *counts):
    return [
        {"interactionType": f"{action}Action", "userInteractionCount": count}
        for count in counts
    ]


JSON_ARRAY_ITEMS = [
    "1e400",
    "0.12345678901234567890123",
    '"a,]\\"}"',
    '{"k": [1, {"[": 2}], "z": 0}',
    "[[], 2]",
    "null",
]
CASES = {
    ExtractionMode.STANDARD: [
        (
            "",
            {
                "url": "asked",
                "title": None,
                "likes": None,
                "images": [],
                "raw_jsonld": [],
            },
        ),
        (make_jsonld_script('{"a":1} {"b":2}'), {"raw_jsonld": ['{"a":1}', '{"b":2}']}),
        (make_jsonld_script('{"a":"} {"}'), {"raw_jsonld": ['{"a":"} {"}']}),
        (make_jsonld_script('{"a":1} junk'), {"raw_jsonld": []}),
        (
            make_jsonld_script([1, {"articleBody": "x"}]),
            {"content": "x", "raw_jsonld": ["1", '{"articleBody": "x"}']},
        ),
        (
            make_jsonld_script(f"[ {' ,'.join(JSON_ARRAY_ITEMS)}\n]")
            + make_jsonld_script("[ ]")
            + make_jsonld_script("[]"),
            {"raw_jsonld": JSON_ARRAY_ITEMS},
        ),
        (
            make_jsonld_script(
                '{"articleBody": {"z": 1, "a": [2.50]}, "headline": 12.0}'
            ),
            {"content": '{"a":[2.5],"z":1}', "title": "12"},
        ),
        (
            make_jsonld_script({"articleBody": None}) + post(headline="later"),
            {"title": None},
        ),
        (make_jsonld_script({"@graph": [{"articleBody": "x"}]}), {"content": None}),
        (
            f"<!-- {post(headline='hidden')} --><title> Shown </title>",
            {"title": " Shown "},
        ),
        ("<title>List<String> tips</title>", {"title": "List<String> tips"}),
        ('<title>Open<link rel="canonical" href="c">', {"title": "Open", "url": "c"}),
        (
            post(headline=2025, **{"@id": "ignored"}),
            {"title": "2025", "content": "2025", "url": "asked"},
        ),
        (post(author={}, creator="Ann"), {"author": "Ann"}),
        (post(author={"url": "u"}), {"author": "u"}),
        (post(author=[{"url": "u"}], creator="Ann"), {"author": None}),
        (
            post(author=["Ann"]) + '<meta name="og:title" content="T">',
            {"author": None, "title": None},
        ),
        (post(interactionStatistic=counters("Like", 5, 0)), {"likes": None}),
        (post(interactionStatistic=counters("Like", 0)) + "7 likes", {"likes": 7}),
        (post(interactionStatistic=counters("Like", "0")) + "7 likes", {"likes": 0}),
        (
            post(interactionStatistic=counters("Share", 3), commentCount=4),
            {"reposts": None, "comments": None},
        ),
        ("<b>3</b><i>comments</i>", {"comments": 3}),
        (
            post(image=["listed"], thumbnailUrl="t")
            + f'<img src={"a" * 20}><img src={"b" * 21}>',
            {"images": ["t", "b" * 21]},
        ),
    ],
    ExtractionMode.LENIENT: [
        (
            post(author=["Ann"]) + '<meta name="og:title" content="T">',
            {"author": "Ann", "title": "T"},
        ),
        ('<meta name="description" content="D">', {"description": "D"}),
    ],
    ExtractionMode.REDUCED: [
        (
            post(interactionStatistic=counters("Share", 3) + counters("Like", 0)),
            {"reposts": 3, "likes": 0},
        ),
        (
            post(
                interactionStatistic=counters("Like", 2, "1.2K")
                + counters("Comment", 4)
            ),
            {"likes": 2, "comments": None},
        ),
        (
            post(articleBody="a", headline="h")
            + post(articleBody="b")
            + post(headline="x"),
            {"content": "b", "title": "h"},
        ),
        (
            make_jsonld_script([{"articleBody": "x"}]) + post(author="Ann"),
            {"content": None, "author": None},
        ),
    ],
}


@pytest.fixture
def pages(table):
    return lambda html_docs: table(
        "page_fetches", ({"fetched_url": "asked", "html": html} for html in html_docs)
    )


@pytest.mark.parametrize("extraction", CASES)
def test_each_extraction_mode_returns_expected_fields(pages, extraction):
    records = collect_rows(
        parse_pages(pages(html for html, _ in CASES[extraction]), extraction)
    )
    for record, (html, expected) in zip(records, CASES[extraction], strict=True):
        assert {name: record[name] for name in expected} == expected, html


def test_large_pages_are_parsed_without_truncation(pages):
    fillers = [
        "<p a=1 b='>'>x &amp; y < z</p>" * 40_000,
        "<script>" + "a<b;" * 200_000 + "</script>",
        "<!--" + "-x" * 200_000 + "-->",
        "<meta " + "a=b " * 100_000 + ">",
        "1," * 200_000 + " " * 200_000 + "x",
    ]
    suffix = post(articleBody="é" * 300_000) + "<p>12 likes"
    for record in collect_rows(
        parse_pages(pages(filler + suffix for filler in fillers)).drop("html")
    ):
        assert (len(record["content"]), record["likes"]) == (300_000, 12)


@pytest.mark.parametrize("extraction", [ExtractionMode.LENIENT, ExtractionMode.REDUCED])
def test_malformed_html_does_not_raise_or_drop_rows(pages, extraction):
    rng = random.Random(0)
    source = "".join(HTML_FRAGMENTS) + post(
        datePublished="9999-99-99",
        interactionStatistic=counters("Like", 10**40, "9" * 400),
    )
    offset_lists = (rng.choices(range(len(source)), k=20) for _ in range(300))
    malformed_pages = [
        "".join(source[start : start + rng.randrange(200)] for start in offsets)
        for offsets in offset_lists
    ]
    malformed_pages += [
        source,
        "<a " * 100_000,
        "<meta " * 50_000,
        '<a b="' * 50_000,
        make_jsonld_script("[" * 5_000 + "]" * 5_000),
        "\0",
        '<a b=">"' * 50_000,
        make_jsonld_script(
            '{"articleBody": "\\ud83c", "author": {"\\ud800": 1, "\\ud801": 2, "?": 3}}'
        ),
        make_jsonld_script(
            '{"articleBody": 1e999999999, "author":' + "[" * 990 + "]" * 990 + "}"
        ),
    ]
    assert len(collect_rows(parse_pages(pages(malformed_pages), extraction))) == len(
        malformed_pages
    )


def test_generic_web_pages_match_python_reference_parser(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    for record in collect_rows(
        with_page_text(parse_pages(pages_df)).select(
            "html", "url", "title", "page_text"
        )
    ):
        page = Page(record.pop("html"))
        assert record == pick(page.record(), "url", "title") | {"page_text": page.text}


def test_parse_plan_has_no_shuffle_or_python_udf(pages):
    plan = get_formatted_plan(parse_pages(pages([""])))
    assert "Exchange" not in plan and "Python" not in plan


def test_downstream_filter_does_not_duplicate_json_parsing(pages):
    parsed_df = parse_pages(pages([""]))
    filtered_df = parsed_df.where(
        "url like 'a%' and title is not null and likes > 3 and author <> ''"
    )
    assert (
        get_formatted_plan(filtered_df).count("parseJson")
        == get_formatted_plan(parsed_df).count("parseJson")
        > 0
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_formatted_plan(extract_page_text(spark, sample_dir))
    assert "EqualNullSafe(http_status,200)" in plan
    assert "ReadSchema: struct<fetch_id:bigint,http_status:int,html:string>" in plan


def test_valid_jsonld_exceeding_parser_limits_is_reported_with_raw_text(table):
    oversized_blocks = [
        '{"a":%s}' % ("[" * 1_100 + "]" * 1_100),
        '{"a":%s}' % ("7" * 1_200),
        '{"%s":1}' % ("k" * 60_000),
    ]
    parsable_block = '{"a":%s,"b":"%s"}' % ("[" * 990 + "]" * 990, "[7" * 40_000)
    html = "".join(
        map(
            make_jsonld_script,
            [*oversized_blocks, parsable_block, parsable_block[:-2], "{broken"],
        )
    )
    [row] = collect_rows(
        find_malformed_jsonld(
            table("page_fetches", [{"fetch_id": 1, "http_status": 200, "html": html}])
        )
    )
    assert (row["broken_blocks"], row["oversized_blocks"]) == (2, oversized_blocks)
