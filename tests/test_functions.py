"""Tests for column functions against hand-picked cases and the standard library. All input is synthetic."""

import html
import json
import re
from datetime import date, datetime
from html.entities import html5

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions import counts, dates, text, urls
from postlens.functions.entities import decode_references
from postlens.functions.json_values import (
    Json,
    first_non_empty_text,
    to_json_array,
    flatten_json,
    parse_document,
)
from postlens.site import Site

batch_test_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="session")
def apply(cluster_like):
    """Return a helper that applies a column function to a list of values and collects the results."""

    def evaluate(column_fn, values, arrow_type=pa.string()):
        df = cluster_like.createDataFrame(
            pa.table({"value": pa.array(list(values), arrow_type)})
        )
        return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(column_fn, cases):
        assert dict(zip(cases, apply(column_fn, cases))) == cases

    return assert_cases


def root(column):
    return Json.root(parse_document(column))


def test_parse_display_count(check):
    valid = {
        "1,234": 1234,
        " 1.2k ": 1200,
        "1.2\xa0K": 1200,
        "3M": 3_000_000,
        "12.9": 12,
        "1,2K": 12_000,
    }
    quirks = {"4.1M": 4_099_999, "1.2 K": 1, "1.5B": 1, "-5": 5, "about 45 likes": 45}
    invalid = dict.fromkeys(
        [None, "", "n/a", ".", "1.2.3", "9223372036854775808", "over " + "9" * 30]
    )
    check(counts.parse_display_count, valid | quirks | invalid)


def test_extract_count_uses_only_first_match(check):
    matching_cases = {
        "x 1.2K\xa0likes, 3 likes": 1200,
        "1\n like.": 1,
        "4 likesé 5 likes": 5,
    }
    check(
        lambda column: counts.extract_count(column, "like"),
        matching_cases | dict.fromkeys(["3 Likes", "done. likes 7 likes"]),
    )


@pytest.mark.parametrize(
    ("written", "iso", "day", "utc"),
    [
        (
            "2025-03-25T08:00:01.250Z",
            "2025-03-25T08:00:01.250000+00:00",
            25,
            datetime(2025, 3, 25, 8, 0, 1, 250_000),
        ),
        (
            "2025-03-26T00:00:00.000-00:00",
            "2025-03-26T00:00:00+00:00",
            26,
            datetime(2025, 3, 26),
        ),
        (
            "2025-03-25 23:30-05:00",
            "2025-03-25T23:30:00-05:00",
            25,
            datetime(2025, 3, 26, 4, 30),
        ),
        ("2025-03-09T02:30", "2025-03-09T02:30:00", 9, datetime(2025, 3, 9, 2, 30)),
        ("2025-03-24", "2025-03-24T00:00:00", 24, datetime(2025, 3, 24)),
    ],
)
def test_valid_dates_are_normalized_and_parsed(check, written, iso, day, utc):
    check(dates.normalize_iso_datetime, {written: iso, iso: iso})
    check(dates.parse_local_date, {written: date(2025, 3, day)})
    check(dates.parse_utc_timestamp, {written: utc})


def test_invalid_dates_are_not_normalized_and_parse_to_null(check):
    invalid_dates = [
        None,
        "",
        "last week",
        "2025",
        "2025-3-5",
        "2025-02-30",
        "0000-01-01",
        "2025-03-24Z",
        "2025-03-24T24:00",
    ]
    check(dates.normalize_iso_datetime, dict(zip(invalid_dates, invalid_dates)))
    check(dates.parse_local_date, dict.fromkeys(invalid_dates))
    check(dates.parse_utc_timestamp, dict.fromkeys(invalid_dates))


def test_out_of_range_utc_timestamp_is_null(check):
    check(
        dates.parse_utc_timestamp,
        dict.fromkeys(["9999-12-31T23:00-05:00", "0001-01-01T00:00+01:00"]),
    )


def test_extracts_url_components(check):
    slugs = {
        "https://a.example/company/acme/posts/?x=1": "acme",
        "/in/ann/": "ann",
        "/company/": "company",
        "/": None,
    }
    check(
        urls.company_slug, slugs | {"https://company/x": "x", "https://a.example": None}
    )
    check(urls.record_key, {"https://a.example/b?u=http://c/": "a.example_b?u=c_"})
    check(urls.activity_id, {"activity-x/activity:007-8": "007", "Activity-1": None})
    check(
        urls.link_host,
        {
            "HTTPS://WWW.News.Example:1/a": "news.example",
            "https://www./": None,
            "ftp://a": None,
        },
    )


def test_search_query_treats_terms_as_literals(check):
    site = Site("other.example")
    check(
        lambda term: site.query("posts", term=term),
        {'100%s {x} "$1"': 'site:other.example/posts "100%s {x} "$1""'},
    )


def test_match_keys_and_hashtags(check):
    check(text.match_key, {" ACME\xa0\n Café ": "acme café", "\x1c ": None, None: None})
    check(
        text.extract_hashtags,
        {"#Été a#b ##two #été #灯り_1. # #x#y": ["été", "two", "灯り_1", "x"]},
    )


def test_parse_document_requires_single_complete_json_value(check):
    valid = {
        ' {"a": 1} ': "object",
        "[]": "array",
        '"0"': "string",
        "1e3": "number",
        "false": "boolean",
        "null": "null",
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            '{"a":1}{"b":2}',
            '{"a":1} junk',
            '{"a":1}] junk',
            "1,2",
            "{'a':1}",
            "[1,]",
            "NaN",
        ]
    )
    check(
        lambda column: F.when(F.isnotnull(parse_document(column)), root(column).kind()),
        valid | invalid,
    )


def test_duplicate_json_key_uses_last_value(check):
    check(
        lambda column: root(column)["a"].integer(),
        {'{"a": 1, "a": 2}': 2, '{"a": 2.0}': None, '{"a": "2"}': None},
    )


def test_only_lone_surrogates_are_dropped(check):
    high_surrogate = chr(0xD83C)
    literal = chr(92) + "ud83c"
    cases = {f"a{high_surrogate}b🎉{chr(0xDF89)}": "ab🎉", literal: literal}
    check(
        lambda column: root(column).string(),
        {json.dumps(value): expected for value, expected in cases.items()},
    )


def test_empty_json_values_are_distinguished_from_their_string_forms(check):
    empty = ["null", '""', "0", "0.0", "-0.0", "0e0", "false", "[]", "{}"]
    non_empty = {
        '"0"': "0",
        '"false"': "false",
        '"[]"': "[]",
        "[0]": "[0]",
        '{"a": null}': '{"a":null}',
        "0.5": "0.5",
    }
    check(
        lambda column: root(column).is_filled(),
        dict.fromkeys(empty, False) | dict.fromkeys(non_empty, True),
    )
    check(
        lambda column: first_non_empty_text(root(column)),
        dict.fromkeys(empty) | non_empty,
    )


def test_flatten_json_handles_deep_nesting(apply):
    (nodes,) = apply(
        lambda column: flatten_json(root(column), column),
        ['{"a":[' * 150 + "1" + "]}" * 150],
    )
    assert len(nodes) == 300
    assert tuple(nodes[-1]) == ("$" + ".a[]" * 150, "number")


def test_all_named_html_entities_are_decoded_once(apply):
    texts = [f"a&{name}b &amp;{name} &&{name}" for name in html5]
    texts += [
        "&#65&#x42;&#X43;&#000000068;",
        "&#0;&#128;&#129;&#xDFFF;&#x110000;&#123456789012;&#xFEFF;",
        "&#; &#x; &;",
    ]
    assert apply(decode_references, texts) == list(map(html.unescape, texts))


def test_attribute_decoding_preserves_url_query_parameters(check):
    cases = {
        "?a=1&copy=2&region=3": "?a=1&copy=2&region=3",
        "&copy 2025 &copy;x": "© 2025 ©x",
    }
    check(lambda column: decode_references(column, in_attribute=True), cases)


@batch_test_settings
@given(st.lists(st.lists(st.none() | st.text() | st.text('",\\u\x1f ')), min_size=50))
def test_to_json_array_matches_json_dumps(apply, arrays):
    expected = [json.dumps(items, ensure_ascii=False) for items in arrays]
    assert apply(to_json_array, arrays, pa.list_(pa.string())) == expected


@batch_test_settings
@given(
    st.lists(
        st.lists(
            st.binary(max_size=3)
            | st.sampled_from([b"\xef\xbf\xbd", b"\x01", b"a", b"b", b"\r", b"\n"])
        ),
        min_size=80,
    )
)
def test_decode_text_file_matches_python_decoding(apply, chunk_lists):
    contents = list(map(b"".join, chunk_lists))
    expected = [
        re.sub("\r\n?", "\n", content.decode(errors="ignore")) for content in contents
    ]
    assert apply(text.decode_text_file, contents, pa.binary()) == expected
