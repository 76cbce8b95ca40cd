"""Tests for credential detection. All credentials and hosts are synthetic."""

import hashlib
import random
import re

from stationmart.llm import queries
from stationmart.llm.credentials import find_secrets
from tests.llm.support import (
    make_corpus,
    to_row_multiset,
    edge_case_documents,
    uses_python_udf,
    read_documents,
    with_conflicting_columns,
)

ACCESS_ID = "AKIA" + "MADEUP00" * 2
SECRET_KEY = "MadeUp/Key+4Tests" * 2 + "zzzzzz"
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def find_strong_spans(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(spark, *texts, **options):
    rows = sorted(
        find_secrets(make_corpus(spark, enumerate(texts)), **options).collect()
    )
    return [
        [
            (finding.kind, row.text[finding.start : finding.end], finding.linked_to)
            for finding in row.findings
        ]
        for row in rows
    ]


def test_strong_findings_match_reference_patterns_including_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "Api_Key",
        "SECRET",
        "toKen",
        ": ",
        "=",
        '"',
        " ",
        "\n",
        "abc",
        "\U0001f600",
        "AKIA",
    ]
    fragments += [
        "0123456789ab",
        "ABCDEFGH",
        "token: ",
        ACCESS_ID,
        ACCESS_ID[:-1],
        "f" * 23,
    ]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(200)]
    rows += [
        *edge_case_documents(),
        rows[0],
        (1, rows[2][1]),
        (None, rows[3][1]),
        (999, "passwd=made-up é " * 20_000),
    ]

    result = find_secrets(with_conflicting_columns(make_corpus(spark, rows)))

    strong_kinds = {kind for kind, *_ in REFERENCE_PATTERNS}
    actual = [
        (
            row.doc_id,
            [
                (finding.kind, finding.start, finding.end)
                for finding in row.findings
                if finding.kind in strong_kinds
            ],
        )
        for row in result.collect()
    ]
    assert to_row_multiset(actual) == to_row_multiset(
        (doc_id, find_strong_spans(text)) for doc_id, text in rows
    )
    assert not uses_python_udf(result)


def test_weak_matches_require_a_complementary_match(spark):
    secret_only, no_secret, pair, triple = collect_findings(
        spark,
        f"checksum {SECRET_KEY}",
        "user=alice host=db.example.test",
        f"{ACCESS_ID}\n{SECRET_KEY}",
        "https://db.example.test:5432/x login: alice pwd=h0rse!",
    )
    assert secret_only == no_secret == []
    assert pair == [
        ("access", ACCESS_ID, ["secret"]),
        ("base64", SECRET_KEY, ["identifier"]),
    ]
    assert triple == [
        ("url", "db.example.test:5432", ["secret"]),
        ("account", "alice", ["secret"]),
        ("passcode", "h0rse!", ["endpoint", "identifier"]),
    ]


def test_links_respect_max_distance_and_scope_boundaries(spark):
    separators = [" " * 30, " " * 31, "\n", "\n \n", "\n[other]\n"]
    findings = collect_findings(
        spark, *(f"{ACCESS_ID}{sep}{SECRET_KEY}" for sep in separators), reach=30
    )
    assert list(map(len, findings)) == [2, 1, 2, 1, 1]


def test_empty_input_returns_no_findings(spark):
    assert collect_findings(spark) == []


def test_digests_match_reference_on_stored_corpus(spark, data_root):
    expected = []
    for doc_id, text in read_documents(data_root / "sf0.01"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_strong_spans(text, whole=True)
        )
        counts = (serialized_spans.count(kind) for kind, *_ in REFERENCE_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert to_row_multiset(
        queries.leaked_credentials(spark, str(data_root / "sf0.01")), "*"
    ) == to_row_multiset(expected)


def test_digests_use_full_match_spans_including_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "Api_Key",
        "apikey",
        "PASSWD",
        "secret",
        "\u017fecret",
        "to\u212aen",
        "ap\u0131key",
        "token=",
    ]
    fragments += [*":= '\"\t\r\n\x00\x85\xa0\u0130\u0301\u2028\ufffd\U0001f600"]
    fragments += ["abc", "+/_.-", "AKIA", ACCESS_ID, "f" * 23]
    texts = [
        f'\U0001f600 token = "{"f" * 24}"',
        None,
        "",
        *("".join(rng.choices(fragments, k=60)) for _ in range(2000)),
    ]
    make_corpus(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = sorted(queries.leaked_credentials(spark, str(tmp_path)).collect())

    assert rows[0].spans == "assign:2:35,hex:11:35"
    for row, text in zip(rows, texts, strict=True):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_strong_spans(text, whole=True)
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            serialized_spans.count(kind) for kind, *_ in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
