"""Tests for credential scanning. All keys, passwords and hosts are fake."""

import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studyloom.llm.credentials import (
    CERTAIN_KINDS,
    MAX_LINK_DISTANCE,
    find_credentials,
    redact_credentials,
    scan_texts,
)
from tests.llm.brute_force import find_high_confidence_secrets
from tests.llm.corpus import create_documents_from_texts
from tests.support import collect_sorted_rows

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
OPAQUE_SECRET = "madeUp0/madeUp1+madeUp2zMadeUp3zMadeUp4z"


def scan_spans(text):
    return scan_texts(pa.array([text]))[0]


def detect_secrets(text):
    return [
        (span["kind"], text[span["start"] : span["end"]]) for span in scan_spans(text)
    ]


FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "ſecret",
        "toKen",
        "token",
        "api_key",
        "APIKEY",
        "AKIA",
        "user",
    ],
    *[
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n\n",
        "é😀",
        "abc",
        "0123456789ab",
        "MADEUP00",
        "://",
        "@",
    ],
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_high_confidence_spans_match_reference_implementation(text):
    spans = [span for span in scan_spans(text) if span["kind"] in CERTAIN_KINDS]
    assert [
        (span["kind"], span["start"], span["end"]) for span in spans
    ] == find_high_confidence_secrets(text)


@pytest.mark.parametrize(
    "text",
    [
        f"commit {OPAQUE_SECRET} fixed it",
        "user=alice and host=db.example.test",
        "write to alice@example.test or see https://example.test/help from 10.0.0.1",
        f"watch https://example.test/v?{OPAQUE_SECRET}",
        "pwd=abc and pin: 1234",
        "password=short",
    ],
)
def test_ignores_low_confidence_candidates_without_supporting_match(text):
    assert detect_secrets(text) == []


def test_access_key_confirms_nearby_secret_and_endpoint():
    assert detect_secrets(
        f"use {ACCESS_KEY} with {OPAQUE_SECRET} at https://store.example.test/b"
    ) == [
        ("access", ACCESS_KEY),
        ("opaque", OPAQUE_SECRET),
        ("url_host", "store.example.test"),
    ]


def test_low_confidence_candidates_can_confirm_each_other():
    assert detect_secrets("login: bob, pwd=abc") == [
        ("user", "login: bob"),
        ("password", "pwd=abc"),
    ]
    assert detect_secrets("postgres://bob:hunter2@db.example.test:5432/shop") == [
        ("url_user", "bob"),
        ("url_password", "hunter2"),
        ("url_host", "db.example.test:5432"),
    ]


def test_spans_are_not_linked_beyond_max_distance_or_across_blank_lines():
    def count_spans(separator):
        forward = ACCESS_KEY + separator + OPAQUE_SECRET
        backward = OPAQUE_SECRET + separator + ACCESS_KEY
        return len(detect_secrets(forward)), len(detect_secrets(backward))

    assert count_spans(" " * MAX_LINK_DISTANCE) == count_spans("\n") == (2, 2)
    assert (
        count_spans(" " * (MAX_LINK_DISTANCE + 1)) == count_spans("\n \r\n") == (1, 1)
    )


def test_linked_spans_share_a_credential_index():
    spans = scan_spans(f"{ACCESS_KEY} {OPAQUE_SECRET}\n\nuser=bob secret=madeup1")
    assert [span["credential"] for span in spans] == [0, 0, 1, 1]


@pytest.mark.parametrize(
    "unit", ["z", "a.", "://a:", "\n ", "pwd= ", "user=a pwd=b ", "1.", "x@"]
)
def test_scan_time_stays_linear_on_adversarial_input(unit):
    start_time = time.process_time()
    scan_spans(f"{ACCESS_KEY} {unit * (200_000 // len(unit))}")
    assert time.process_time() - start_time < 5


def test_span_offsets_are_in_code_points(spark):
    (row,) = find_credentials(
        create_documents_from_texts(spark, [f"😀é {ACCESS_KEY}"])
    ).collect()
    assert [tuple(span) for span in row.spans] == [("access", "identifier", 3, 23, 0)]


def test_scan_preserves_edge_case_rows_and_columns(awkward_docs, no_docs):
    scanned_df = find_credentials(awkward_docs)
    assert all(row.spans == [] for row in scanned_df.select("spans").collect())
    assert collect_sorted_rows(scanned_df.drop("spans")) == collect_sorted_rows(
        awkward_docs.drop("spans")
    )
    assert find_credentials(no_docs).isEmpty()


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [f'é token = "{"0a" * 20}" for user=bob.', "nothing here", "", None]
    assert collect_sorted_rows(
        redact_credentials(create_documents_from_texts(spark, texts), "#"),
        "doc_id",
        "text",
    ) == [
        (0, 'é #" for #'),
        *list(enumerate(texts))[1:],
    ]
