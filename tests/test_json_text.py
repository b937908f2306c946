"""Tests for raw JSON splitting and JSON exceeding Spark's parser limits. All inputs, valid or not, are synthetic."""

import json
import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlens.functions.arrays import prefix_sums
from postlens.functions.json_text import split_raw_items, get_raw_member
from postlens.functions.json_values import Json, flatten_json, parse_document
from postlens.operators.extraction import ExtractionMode, parse_pages
from postlens.queries.master import rebuild_master_from_files
from postlens.queries.pages import extract_jsonld, jsonld_schema_drift
from tests.compare import collect_column
from tests.odd_tables import write_table

OVERSIZED_JSON_CASES = {
    "deep arrays": "[" * 1_100 + "]" * 1_100,
    "deep objects": '{"k":[1,' * 1_300 + '"]}"' + "]}" * 1_300,
    "just too deep": "[" * 999 + "]" * 999,
    "wide where it is cut": "[" * 498 + "[0]," * 20_000 + "[" * 600 + "]" * 1_098,
    "long integer": "7" * 1_200,
    "long fraction": "-0." + "3" * 1_200 + "e+5",
    "long name": '{"%s" : 1}' % ("😀" * 30_000),
}


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type=pa.string()):
        df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
        return df.select(function(F.col("value"))).toArrow()[0].to_pylist()

    return evaluate


def make_jsonld_page(block):
    return f'<script type="application/ld+json">{block}</script>'


def posting(extra):
    return '{"headline": "before", "extra": %s, "articleBody": "after"}' % extra


def is_valid(text):
    try:
        json.loads(text, parse_int=float)
    except ValueError:
        return False
    return True


def generate_json_text(rng, depth):
    def add_whitespace(text):
        return rng.choice(["", " ", "\n\t"]) + text + rng.choice(["", "\r\n"])

    if not depth or rng.random() < 0.3:
        return rng.choice(
            ["1e400", "-0.10", "null", '""', r'"a,\"]}\\"', r'"\u0000:{"', '"é😀"']
        )
    children = [
        add_whitespace(generate_json_text(rng, depth - 1))
        for _ in range(rng.randrange(4))
    ]
    return rng.choice(
        [
            "[%s ]" % ",".join(children),
            "{%s}" % ",".join(f'"k":{value}' for value in children),
        ]
    )


def test_prefix_sums(apply):
    arrays = [list(range(-3, size - 3)) for size in (0, 1, 2, 3, 4, 5, 8, 9, 1_000)]
    assert apply(prefix_sums, [*arrays, None], pa.list_(pa.int32())) == [
        *map(list, map(accumulate, arrays)),
        None,
    ]


def test_items_and_members_are_extracted_verbatim(apply):
    rng = random.Random(1)
    arrays = [
        [generate_json_text(rng, 3) for _ in range(rng.randrange(5))]
        for _ in range(200)
    ]
    arrays += [list(OVERSIZED_JSON_CASES.values()), ["{}"] * 50_000]
    assert (
        apply(split_raw_items, [" [\n%s ] " % " , ".join(items) for items in arrays])
        == arrays
    )

    keys = ['"other"', '"k"', '"k\\""', '"\\u006b"']
    objects = [
        "{%s}" % ",".join(f"{key} :\n{item}" for key, item in zip(keys, items))
        for items in arrays
    ]
    expected = [
        items[3] if len(items) > 3 else items[1] if len(items) > 1 else None
        for items in arrays
    ]
    assert apply(lambda text: get_raw_member(text, "k"), objects) == expected


def test_oversized_json_validation_matches_python_parser(apply):
    rng, texts = random.Random(2), []
    for value in [
        '{"k":[1,' * 560 + "0" + "]}" * 560,
        "7" * 1_100,
        '{"%s":1}' % ("k" * 51_000),
    ]:
        for _ in range(60):
            text = posting(value)
            offset = rng.choice(
                [rng.randrange(len(text)), rng.randrange(40), 2_010 + rng.randrange(24)]
            )
            mutation = rng.choice(
                ["", "[", "]", "}", ",", ":", '"', " ", "-", "0", "\\", "\n", "[1]"]
            )
            texts.append(text[:offset] + mutation + text[offset + rng.randrange(2) :])
    nested = "[" * 700 + "]" * 700
    texts += [
        "[" * 498 + inner + "]" * 498
        for inner in ("{%s:1}" % nested, "[-%s]" % nested, "[%s.5]" % nested)
    ]
    texts += [
        "[" * 1_200,
        "]" * 1_200 + "[" * 1_200,
        OVERSIZED_JSON_CASES["deep arrays"] + ",1",
        "0" + "7" * 1_200,
    ]
    expected = list(map(is_valid, texts))
    assert 20 < sum(expected) < 160
    assert apply(lambda text: F.isnotnull(parse_document(text)), texts) == expected


def test_long_numbers_parse_like_short_numbers(apply):
    numbers = ["12." + "7" * 1_200, "7" * 1_200, "-3" + "0" * 1_200 + "e-1200"]
    assert apply(lambda text: Json.root(parse_document(text)).truncated(), numbers) == [
        12,
        None,
        -3,
    ]


@pytest.mark.parametrize(
    "extraction", [ExtractionMode.STANDARD, ExtractionMode.REDUCED]
)
def test_post_is_parsed_despite_oversized_member(table, extraction):
    blocks = list(map(posting, OVERSIZED_JSON_CASES.values()))
    posts = parse_pages(
        table("page_fetches", ({"html": make_jsonld_page(block)} for block in blocks)),
        extraction,
    )
    assert posts.select("title", "content", "raw_jsonld").collect() == [
        ("before", "after", [text]) for text in blocks
    ]


def test_oversized_string_is_masked_but_still_validated(spark):
    long_string = F.concat(
        F.repeat(F.lit("a"), 20_000_100), F.when(F.col("id") == 1, "\\x").otherwise("")
    )
    texts = (
        spark.range(2)
        .select(F.format_string(posting('"%s"'), long_string).alias("text"))
        .repartition(2)
    )
    bodies = texts.select(
        Json.root(parse_document(F.col("text")))["articleBody"].string().alias("body")
    )
    assert set(collect_column(bodies, "body")) == {"after", None}


def test_oversized_values_are_extracted_verbatim(spark, tmp_path):
    nested = OVERSIZED_JSON_CASES["deep objects"]
    number = OVERSIZED_JSON_CASES["long integer"]
    html = (
        make_jsonld_page(posting(nested))
        + make_jsonld_page(f"[{number}, {nested}]")
        + make_jsonld_page(f"{posting(number)} {nested}")
    )
    write_table(
        tmp_path, "page_fetches", [{"fetch_id": 1, "http_status": 200, "html": html}]
    )
    assert extract_jsonld(spark, str(tmp_path)).orderBy("pos").drop(
        "fetch_id", "pos"
    ).collect() == [
        ("object", False, posting(nested)),
        ("number", False, number),
        ("object", False, nested),
        ("object", True, posting(number)),
        ("object", True, nested),
    ]


def test_flattening_handles_deep_nesting_and_long_keys(spark, apply, tmp_path):
    (fields,) = apply(
        lambda text: flatten_json(Json.root(parse_document(text)), text),
        [OVERSIZED_JSON_CASES["long name"]],
    )
    assert fields == [{"json_path": "$." + "😀" * 30_000, "kind": "number"}]
    html = make_jsonld_page('{"a":' * 1_100 + "[7]" + "}" * 1_100)
    write_table(
        tmp_path, "page_fetches", [{"fetch_id": 1, "http_status": 200, "html": html}]
    )
    expected_types = {"$" + ".a" * depth: "object" for depth in range(1, 1_100)}
    expected_types |= {"$" + ".a" * 1_100: "array", "$" + ".a" * 1_100 + "[]": "number"}
    assert (
        dict(
            jsonld_schema_drift(spark, str(tmp_path))
            .select("json_path", "kind")
            .collect()
        )
        == expected_types
    )
