"""Tests for credential detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_table_rows,
    write_documents,
)
from tickloom.llm.credentials import (
    RULES,
    find_credentials,
    redact_credentials,
    secret_scan,
)

# Fake test credentials; neither was ever issued.
ACCESS_ID = "AKIA" + "TEST" * 4
KEY = "Made/Up+" * 5


def find_base_spans(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, m in sorted(matches, key=lambda pair: pair[1].start())
    ]


def test_base_spans_match_reference_regex_scan(spark, data_root, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "abc",
        "AKIA",
        "Q" * 8,
        "0a" * 6,
    ]
    fragments += ["😀", "\n\n", "user="]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += [
        text for (text,) in read_table_rows(data_root / "sf0.01", "documents", "text")
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token:abcdefg",
        f"{make_random_text(0, 30_000)} {ACCESS_ID}",
        f"pin=1 {ACCESS_ID} " * 1000,
    ]

    rows = sorted(secret_scan(spark, write_documents(tmp_path, texts)).collect())
    for row, text in zip(rows, texts, strict=True):
        spans = find_base_spans(text or "")
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ] == spans


def test_weak_candidates_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        f"{KEY} alone": [],
        "user=ann at https://db.example.org": [],
        "pin=1234 pwd=x": [],
        f"{ACCESS_ID} {KEY}": [("access", ACCESS_ID), ("key", KEY)],
        "é user: ann\npassword: abc": [
            ("account", "user: ann"),
            ("passcode", "password: abc"),
        ],
        "ftp://example.org:21/ token=abcdefg": [
            ("endpoint", "ftp://example.org:21"),
            ("assign", "token=abcdefg"),
        ],
        "user=ann\n\npin=1234": [],
        "user=ann\n[other]\npin=1234": [],
        f"user=ann{' ' * 200}pin=1234": [
            ("account", "user=ann"),
            ("passcode", "pin=1234"),
        ],
        f"user=ann{' ' * 201}pin=1234": [],
    }
    rows = sorted(find_credentials(documents(spark, list(enumerate(cases)))).collect())
    actual = {
        text: [(span.kind, text[span.start : span.end]) for span in row.spans]
        for text, row in zip(cases, rows)
    }
    assert actual == cases


def test_prefilter_does_not_drop_spans(spark, monkeypatch):
    names = "Password passwd SECRET token apikey api_key pwd pass passphrase PIN user username user_id login".split()
    names += ["clientid", "client_id", "host", "server", "https", "note", "😀"]
    separators = ["=", ":", "://", " = ", '": "', "'=", f"{' ' * 50}:", "\n:"]
    values = [
        "x",
        "1234",
        "abcdefg",
        ACCESS_ID,
        ACCESS_ID[:-1],
        KEY,
        "0a" * 12,
        "é" * 30,
        "ann:made!up@host",
    ]
    rng = random.Random(2)
    texts = [
        f"{name}{sep}madeup {secret}"
        for name in names
        for sep in separators
        for secret in (ACCESS_ID, "0a" * 12)
    ]
    texts += [
        "".join(
            map(rng.choice, [names, separators, values, " \n😀"] * rng.randrange(1, 3))
        )
        for _ in range(2000)
    ]
    docs = documents(
        spark,
        list(
            enumerate(
                [
                    *texts,
                    *values,
                    *EDGE_CASE_TEXTS,
                    f"{make_random_text(0, 200_000)} {ACCESS_ID}",
                ]
            )
        ),
    )

    with_prefilter = sorted(find_credentials(docs).collect())
    monkeypatch.setattr(
        "tickloom.llm.credentials._CLUES", {rule.clue: "" for rule in RULES}
    )
    assert with_prefilter == sorted(find_credentials(docs).collect())
    assert {span.kind for row in with_prefilter for span in row.spans} == {
        rule.name for rule in RULES
    }


def test_redaction_changes_only_matched_spans(spark):
    raw_text, redacted_text = f"😀 token = {'ab' * 12} and {ACCESS_ID}.", "😀 # and #."
    rows = [
        (1, raw_text),
        (1, raw_text),
        (1, "same id"),
        (None, raw_text),
        (2, ACCESS_ID),
        *enumerate(EDGE_CASE_TEXTS, start=3),
    ]
    expected = [
        (doc_id, {raw_text: redacted_text, ACCESS_ID: "#"}.get(text, text))
        for doc_id, text in rows
    ]
    redacted = redact_credentials(documents(spark, rows), "#")
    assert Counter(redacted.collect()) == Counter(documents(spark, expected).collect())


def test_fully_redacts_passwords_with_symbols_or_in_urls(spark):
    cases = {
        "DB_USER=ann DB_PASSWORD=p@ssw0rd!x": "DB_# DB_#",
        'token="abcdefg$h%i", next': '#", next',
        "user=ann password=p@s pwd=!x": "# # #",
        "password=p@s alone": "password=p@s alone",
        "postgres://admin:Madeup99@db.example.org:5432/app": "#@db.example.org:5432/app",
        "redis://:m@de-up@cache": "redis://#@cache",
        "https://example.org:8080/ann@home": "https://example.org:8080/ann@home",
    }
    redacted = redact_credentials(documents(spark, list(enumerate(cases))), "#")
    assert [row.text for row in sorted(redacted.collect())] == list(cases.values())


def test_redaction_of_long_texts_matches_span_by_span_replacement(spark):
    fragments = [
        f" {ACCESS_ID} ",
        f"token={'0a' * 12}",
        "0a" * 12,
        "user=ann pin=1 ",
        "😀" * 40,
        "\r\n\n",
        "-" * 300,
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [f"{'é' * (256 - n)}{ACCESS_ID}" for n in (0, 1, 19, 20, 21)] + [
        f"😀 {ACCESS_ID} " * 50_000
    ]
    docs = documents(spark, list(enumerate(texts)))

    expected = []
    for text, row in zip(texts, sorted(find_credentials(docs).collect()), strict=True):
        clean_segments, redacted_end = [], 0
        for span in row.spans:
            if span.start >= redacted_end:
                clean_segments.append(text[redacted_end : span.start])
            redacted_end = max(redacted_end, span.end)
        expected.append("#".join([*clean_segments, text[redacted_end:]]))
    assert [
        row.text for row in sorted(redact_credentials(docs, "#").collect())
    ] == expected


def test_empty_corpus_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        find_credentials(empty_df).collect()
        == redact_credentials(empty_df).collect()
        == []
    )
