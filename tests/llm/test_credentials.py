import random
import re
from hashlib import sha256

import pytest

from postlens.llm import queries
from postlens.llm.credentials import DETECTORS, find_secrets
from tests.llm.tables import (
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

# All credentials in this module are fake test data.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_OPAQUE_SECRET = "madeUp/" + "Zq7" * 11
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
PAIRING_CASES = {
    f"{FAKE_ACCESS_KEY} and {FAKE_OPAQUE_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", FAKE_OPAQUE_SECRET),
    ],
    f"alone {FAKE_OPAQUE_SECRET}": [],
    f"{FAKE_ACCESS_KEY}\n \n{FAKE_OPAQUE_SECRET}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_OPAQUE_SECRET}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY}{' ' * 300}{FAKE_OPAQUE_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", FAKE_OPAQUE_SECRET),
    ],
    f"{FAKE_ACCESS_KEY}{' ' * 301}{FAKE_OPAQUE_SECRET}": [("access", FAKE_ACCESS_KEY)],
    "user=ann\npwd=abc\nhost=db.example.org:5432": [
        ("account", "ann"),
        ("passcode", "abc"),
        ("host", "db.example.org:5432"),
    ],
    "user=ann at https://example.org or 192.0.2.1": [],
    "pin: 1234": [],
    "postgres://ann:made!up@db.example.org:5432/shop": [
        ("account", "ann"),
        ("passcode", "made!up"),
        ("host", "db.example.org:5432"),
    ],
    f"amqp://{'u' * 300}:{'made!' * 200}@mq": [
        ("account", "u" * 300),
        ("passcode", "made!" * 200),
        ("host", "mq"),
    ],
    "redis://:madeup@cache": [("passcode", "madeup"), ("host", "cache")],
    "ssh://ann@192.0.2.1 pwd=abc": [
        ("account", "ann"),
        ("host", "192.0.2.1"),
        ("passcode", "abc"),
    ],
    "mysql://ann:<yours>@db or mysql://ann:${YOURS}@db": [],
    "https://example.org:8080/@ann": [],
    f"😀 https://api.example.org/v1 token={FAKE_OPAQUE_SECRET}": [
        ("url", "https://api.example.org"),
        ("assign", FAKE_OPAQUE_SECRET),
    ],
    f"token = '{FAKE_HEX_TOKEN}'": [
        ("assign", FAKE_HEX_TOKEN),
        ("hex", FAKE_HEX_TOKEN),
    ],
}


def reference_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), rule_index, kind, match.end(group))
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def reference_findings(text, max_distance):
    """Yield the expected (start, end, kind, partners) findings by comparing all candidate pairs."""
    boundaries = [match.end() for match in re.finditer(r"\n *(?=\n)", text)]
    candidates = [
        (*m.span(1), d)
        for d in DETECTORS
        for m in re.finditer(d.pattern, text, re.A)
        if len(m[1]) >= d.shortest
    ]
    for start, end, detector in candidates:
        in_scope = [
            candidate
            for candidate in candidates
            if all((offset < end) == (offset < candidate[1]) for offset in boundaries)
        ]
        gaps = [
            (max(other_start - end, start - other_end), other_start, other)
            for other_start, other_end, other in in_scope
        ]
        is_secret = detector.role == "secret"
        partners = {
            other_start
            for gap, other_start, other in gaps
            if 0 <= gap <= max_distance and is_secret != (other.role == "secret")
        }
        if (
            not detector.weak
            or partners
            and all(gap >= 0 or other.weak for gap, _, other in gaps)
        ):
            yield start, end, detector.kind, sorted(partners)


@pytest.fixture(scope="module")
def linked(cluster_like):
    findings_by_id = dict(
        collect_sorted_tuples(
            find_secrets(make_documents(cluster_like, list(enumerate(PAIRING_CASES)))),
            "*",
        )
    )
    return {text: findings_by_id[doc_id] for doc_id, text in enumerate(PAIRING_CASES)}


@pytest.mark.parametrize("text", PAIRING_CASES, ids=range(len(PAIRING_CASES)))
def test_weak_matches_require_nearby_partner_in_same_scope(linked, text):
    assert [
        (finding.kind, text[finding.start : finding.end]) for finding in linked[text]
    ] == PAIRING_CASES[text]


def test_findings_include_partner_offsets(linked):
    findings = linked["user=ann\npwd=abc\nhost=db.example.org:5432"]
    assert [(finding.start, finding.partners) for finding in findings] == [
        (5, [13]),
        (13, [5, 22]),
        (22, [13]),
    ]


def test_interval_join_matches_brute_force(spark):
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_OPAQUE_SECRET,
        f"token={FAKE_HEX_TOKEN}",
        "pwd=abc",
        "user=ann",
        "https://example.org",
        "\n\n",
        "é" * 17,
        "x" * 40,
    ]
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(fragments, k=14))) for i in range(200)]
    for doc_id, findings in collect_sorted_tuples(
        find_secrets(make_documents(spark, rows), reach=45), "*"
    ):
        actual = [
            (finding.start, finding.end, finding.kind, finding.partners)
            for finding in findings
        ]
        assert sorted(actual) == sorted(reference_findings(rows[doc_id][1], 45))


def test_strong_spans_match_reference_on_edge_cases(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "\n\n",
        "abc",
        "😀",
        "\x00",
    ]
    fragments += [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:19],
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[:23],
        "secret=token",
        "user=x ",
    ]
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices(fragments, k=25))) for i in range(300)]
    rows += [
        (None, f"token={FAKE_HEX_TOKEN}"),
        (None, f"token={FAKE_HEX_TOKEN}"),
        (-1, None),
        (-2, ""),
        (-3, "a" * 400_000),
    ]
    rows += [
        (-4, f"é token={FAKE_HEX_TOKEN} " * 20_000),
        (-5, f"{generate_text(1, 100_000)} {FAKE_ACCESS_KEY}"),
    ]
    results = collect_sorted_tuples(find_secrets(make_documents(spark, rows)), "*")
    strong_spans = [
        (
            doc_id,
            [
                (span.kind, span.start, span.end)
                for span in spans
                if span.kind in REFERENCE_RULES
            ],
        )
        for doc_id, spans in results
    ]
    assert sort_rows(strong_spans) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents(spark, [])).collect() == []


def test_query_counts_and_hashes_strong_spans(spark, sample_dir, sample):
    results_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_dir).collect()
    }
    assert sum(row.n_assign for row in results_by_id.values())
    for row in sample("documents"):
        spans, actual = (
            reference_spans(row["text"], whole_matches=True),
            results_by_id[row["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert list(actual)[1:5] == [
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        ]
        assert set(serialized_spans) <= set(actual.spans.split(","))


def test_query_starts_assignment_span_at_key_name(spark, tmp_path):
    cases = {
        "😀 PassWord = 'madeup' token=short": ("assign:2:20", "assign:2:20"),
        f"token={FAKE_HEX_TOKEN} {FAKE_ACCESS_KEY}": (
            "assign:0:38,hex:6:38,access:39:59",
        )
        * 2,
        "user=token=madeup pwd=abc": (
            "assign:5:17",
            "assign:5:17,account:5:10,passcode:22:25",
        ),
        None: ("", ""),
    }
    make_documents(spark, list(enumerate(cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.secret_spans(spark, str(tmp_path)).select(
        "doc_id", "base_sha256", "spans"
    )
    expected = [
        (sha256(base_spans.encode()).hexdigest(), spans)
        for base_spans, spans in cases.values()
    ]
    assert [row[1:] for row in sorted(result_df.collect())] == expected
