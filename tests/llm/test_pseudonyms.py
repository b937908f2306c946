import re
from datetime import date, timedelta

import pytest

from postlens.llm import queries
from postlens.llm.__main__ import main
from postlens.llm.feistel import Permutation
from postlens.llm.pseudonyms import pseudonymise, restore
from tests.compare import get_formatted_plan
from tests.llm.tables import (
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

# The key and all PII in this module are fake test data.
KEY = b"made-up key"
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "ssn",
    "+1 (202) 555-0142": "phone",
    "202-555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "Ann.Lee+7@mail.example.org": "email",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "29/02/2020": "date",
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "666-45-6789",
    "256.1.1.1",
    "1.2.3.4.5",
]
INVALID_IDENTIFIERS += [
    "2021-02-29",
    "version 4.0.",
    "0.4111111111111111",
    "x4111111111111111",
    "12345",
    "a@b",
]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def pseudonymize_values(spark, values, key=KEY):
    """Pseudonymize each value inside a sentence and return a mapping of value to (output text, spans)."""
    rows = [(i, f"😀 {value}, said so.") for i, value in enumerate(values)]
    results = sorted(
        collect_sorted_tuples(
            pseudonymise(make_documents(spark, rows), key), "doc_id", "text", "spans"
        )
    )
    return {
        value: (text[2:-10], list(map(tuple, spans)))
        for value, (_, text, spans) in zip(values, results)
    }


@pytest.mark.parametrize("size", [2, 3, 10, 156, 1000])
def test_permutation_is_invertible_and_has_no_fixed_points(size):
    permuted = [Permutation(KEY).move(number, size, "test") for number in range(size)]
    assert sorted(permuted) == list(range(size)) and all(
        new != old for old, new in enumerate(permuted)
    )
    assert [
        Permutation(KEY, -1).move(number, size, "test") for number in permuted
    ] == list(range(size))


def test_permutation_changes_leading_digits_of_large_numbers():
    number, size = int("7" * 700), 10**700
    permuted = Permutation(KEY).move(number, size, "test")
    assert (
        str(permuted).count("7") < 140
        and Permutation(KEY, -1).move(permuted, size, "test") == number
    )


def test_pseudonyms_preserve_format_and_are_consistent_across_formats(spark):
    results = pseudonymize_values(spark, [*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS])
    pseudonyms = {value: text for value, (text, _) in results.items()}
    for value, kind in VALID_IDENTIFIERS.items():
        assert pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)
        assert results[value][1] == [(kind, 2, 2 + len(value))]
    assert all(results[value] == (value, []) for value in INVALID_IDENTIFIERS)

    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0142"]) == "1" + pseudonyms[
        "202-555-0142"
    ].replace("-", "")
    day = date.fromisoformat(pseudonyms["2020-02-29"])
    assert (pseudonyms["29.02.2020"], pseudonyms["02/29/2020"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert pseudonyms["29/02/2020"] == f"{day:%d/%m/%Y}"
    assert all(
        text != pseudonyms[value]
        for value, (text, _) in pseudonymize_values(
            spark, VALID_IDENTIFIERS, b"another key"
        ).items()
    )


def format_date_variants(day):
    ordinal_suffix = (
        "th"
        if 11 <= day.day <= 13
        else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
    )
    variants = [
        f"{day:%Y-%m-%d}",
        f"{day.day} {day:%B %Y}",
        f"{day:%B} {day.day}{ordinal_suffix}, {day.year}",
    ]
    return " or ".join(variants)


def test_date_pseudonyms_are_consistent_and_reversible_across_month_formats(spark):
    rows = [
        (n, format_date_variants(date(1999, 12, 1) + timedelta(n))) for n in range(400)
    ]
    pseudonymized_df = pseudonymise(make_documents(spark, rows), KEY)
    for doc_id, text, spans in collect_sorted_tuples(
        pseudonymized_df, "doc_id", "text", "spans"
    ):
        assert (
            rows[doc_id][1]
            != text
            == format_date_variants(date.fromisoformat(text[:10]))
        )
        assert [text[start:end] for _, start, end in spans] == text.split(" or ")
    assert collect_sorted_tuples(
        restore(pseudonymized_df, KEY), "doc_id", "text"
    ) == sort_rows(rows)


def test_date_mapping_is_one_to_one_across_unambiguous_formats(spark):
    def format_unambiguous_variants(day):
        formats = [
            "%Y-%m-%d",
            "%m/%d/%Y",
            "%d.%m.%Y",
            *(["%d/%m/%Y"] if day.day > 12 else []),
        ]
        return " or ".join(
            [*map(day.strftime, formats), f"{day.day} {day:%B %Y}".upper()]
        )

    days = [
        date(1900, 1, 1) + timedelta(n)
        for n in range((date(2100, 1, 1) - date(1900, 1, 1)).days)
    ]
    docs = (
        make_documents(spark, [(0, format_unambiguous_variants(day)) for day in days])
        .select("text")
        .repartition(8)
    )
    assert sorted(pseudonymise(docs, KEY).toArrow()["text"].to_pylist()) == list(
        map(format_unambiguous_variants, days)
    )


def test_detects_values_adjacent_to_underscores(spark):
    values = ["4111111111111111", "123-45-6789", "2020-02-29", "DE89370400440532013000"]
    results = pseudonymize_values(
        spark, values + [f"key_{value}_old" for value in values]
    )
    assert all(
        results[f"key_{value}_old"][0] == f"key_{results[value][0]}_old"
        for value in values
    )


def test_cli_writes_no_output_without_secret_key(spark, sample_dir, tmp_path):
    with pytest.raises(queries.DemoKeyWarning, match=queries.PSEUDONYM_SETTING):
        main(
            [
                "pseudonymised_documents",
                "--data",
                sample_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
    assert not list(tmp_path.iterdir())


def test_preserves_abbreviated_month_and_unpadded_date_formats(spark):
    valid = ["1985-03-07", "07-Mar-1985", "Mar. 7, 1985", "3/7/1985", "7.3.1985"]
    invalid = ["30 February 1985", "March 1985", "7 Marching 1985", "May 7, 19850"]
    results = pseudonymize_values(spark, valid + invalid)
    day = date.fromisoformat(results[valid[0]][0])
    dot = "" if day.month == 5 else "."
    assert [results[value][0] for value in valid[1:]] == [
        f"{day:%d-%b-%Y}",
        f"{day:%b}{dot} {day.day}, {day.year}",
        f"{day.month}/{day.day}/{day.year}",
        f"{day.day}.{day.month}.{day.year}",
    ]
    assert all(results[value] == (value, []) for value in invalid)


def test_detects_iban_followed_by_uppercase_word(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
        "GB82 WEST 1234 5698 7654 32",
    ]
    results = pseudonymize_values(
        spark,
        [f"{iban}{suffix}" for iban in ibans for suffix in ("", " BIC", " 2500 EUR")],
    )
    for iban in ibans:
        pseudonym, spans = results[iban]
        assert pseudonym != iban and all(
            results[iban + suffix] == (pseudonym + suffix, spans)
            for suffix in (" BIC", " 2500 EUR")
        )


def test_detects_valid_value_overlapping_invalid_match(spark):
    card = "4111 1111 1111 1111"
    values_by_prefix = {"2024 ": card, "AB12 ": card, "2020-13-": "12/25/1990"}
    results = pseudonymize_values(
        spark,
        [
            *values_by_prefix.values(),
            *(prefix + value for prefix, value in values_by_prefix.items()),
        ],
    )
    for prefix, value in values_by_prefix.items():
        assert (
            prefix + value != results[prefix + value][0] == prefix + results[value][0]
        )


def test_detects_full_email_address_with_accented_letters(spark):
    for value, (text, spans) in pseudonymize_values(
        spark, ["josé.garcia@example.com", "Émile.Weiß@bücher.example"]
    ).items():
        assert (
            spans == [("email", 2, 2 + len(value))]
            and shape(text) == shape(value)
            and text[:4] != value[:4]
        )


def test_round_trips_edge_case_rows(spark):
    all_identifiers = " and ".join([*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS])
    rows = [
        (1, None),
        (2, ""),
        (None, all_identifiers),
        (3, all_identifiers),
        (3, all_identifiers),
        (4, "1" * 300_000),
    ]
    rows += [
        (5, f"{generate_text(1, 200_000)} {all_identifiers}"),
        (6, "+1 (202) 555-0142 4111111111111111 192.0.2.17"),
    ]
    docs = make_documents(spark, rows)
    pseudonymized_df = pseudonymise(docs, KEY)
    assert pseudonymized_df.columns == [*docs.columns, "n_replaced", "spans"]
    counts = [
        0,
        0,
        len(VALID_IDENTIFIERS),
        len(VALID_IDENTIFIERS),
        len(VALID_IDENTIFIERS),
        0,
        len(VALID_IDENTIFIERS),
        3,
    ]
    expected = [(*row, count) for row, count in zip(rows, counts)]
    assert collect_sorted_tuples(
        restore(pseudonymized_df, KEY), "doc_id", "text", "n_replaced"
    ) == sort_rows(expected)
    conflicting_df = docs.withColumns(
        dict.fromkeys(["n_replaced", "spans"], docs["key"])
    )
    assert pseudonymise(conflicting_df, KEY).dtypes == pseudonymized_df.dtypes


def test_replaces_only_selected_identifier_kinds(spark):
    [(text,)] = collect_sorted_tuples(
        pseudonymise(
            make_documents(spark, [(1, "2020-02-29 192.0.2.17")]), KEY, ["ipv4"]
        ),
        "text",
    )
    assert text.startswith("2020-02-29 ") and "192.0.2.17" not in text
    with pytest.raises(ValueError, match="ipv5"):
        pseudonymise(make_documents(spark, []), KEY, ["ipv5"])


def test_empty_input_returns_no_rows(spark):
    assert pseudonymise(make_documents(spark, []), KEY).collect() == []


def test_plan_has_single_python_udf_and_no_shuffle(spark):
    plan = get_formatted_plan(pseudonymise(make_documents(spark, [(1, "a")]), KEY))
    assert "Exchange" not in plan and plan.count("rewrite_all(") == 1


def test_query_replaces_contact_details_and_preserves_plain_text(
    spark, sample_dir, sample
):
    with pytest.warns(queries.DemoKeyWarning):
        output_by_id = dict(
            collect_sorted_tuples(
                queries.pseudonymised_documents(spark, sample_dir), "doc_id", "text"
            )
        )
    contact_pattern = re.compile(
        r"\w+\.\d+@\w+\.example\.com|\+1 \(\d{3}\) 555-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    contacts = [
        (row["doc_id"], contact)
        for row in sample("documents")
        for contact in contact_pattern.findall(row["text"])
    ]
    assert contacts and not any(
        contact in output_by_id[doc_id] for doc_id, contact in contacts
    )
    for row in sample("documents"):
        assert shape(output_by_id[row["doc_id"]]) == shape(row["text"])
        assert output_by_id[row["doc_id"]] == row["text"] or re.search(
            r"\d\d", row["text"]
        )
