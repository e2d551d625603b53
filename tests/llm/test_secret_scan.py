"""The prefiltered scan finds what scanning whole texts finds. All credentials are made up for the test."""

import hashlib
import random
import re
import string
import zlib

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df, sort_rows
from tillcast.llm.secret_scan import GENERIC_RULES, find_secrets

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = re.sub("[0IOl]", "", BASE62)
FRAGMENTS = [
    "password",
    "PassWD",
    "ſecret",
    "token",
    "toKen",
    "api_key",
    "APIKEY",
    "AKIA",
    "akia",
    "=",
    ": ",
    '"',
    " ",
]
FRAGMENTS += [
    "0123456789abcdef",
    "deadbeef",
    "XYZ01234",
    "x",
    "é",
    "😀",
    "\n",
    "token=",
    "secret = '",
]


def encode(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def run_secret_scan(spark, rows, *extra_columns):
    results = find_secrets(create_documents_df(spark, rows, *extra_columns)).collect()
    return sort_rows(
        (row.doc_id, [tuple(span) for span in row.secrets]) for row in results
    )


def brute_force_secret_scan(text):
    matches = (
        (rule_index, rule, match)
        for rule_index, rule in enumerate(GENERIC_RULES)
        for match in re.finditer(rule.pattern, text, re.A)
    )
    group_and_min_length = {"assign": (2, 8), "access": (0, 16), "hex": (0, 32)}
    spans = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule, match in matches
        if len(match[group_and_min_length[rule.kind][0]])
        >= group_and_min_length[rule.kind][1]
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_spans_match_brute_force_scan(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(1500)]
    expected = sort_rows(
        (doc_id, brute_force_secret_scan(text)) for doc_id, text in rows
    )
    assert run_secret_scan(spark, rows) == expected
    assert {kind for _, spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_offsets_use_code_points_and_rejected_matches_are_consumed(spark):
    rows = [
        (1, f'😀é token = "{"ab" * 16}"'),
        (2, "token=token: 12345678"),
        (3, "AKIA12345678901 AKIA123456789012"),
    ]
    assert run_secret_scan(spark, rows) == [
        (1, [("assign", 3, 44), ("hex", 12, 44)]),
        (2, []),
        (3, [("access", 16, 32)]),
    ]


def test_tokens_require_valid_checksum(spark):
    body = "MadeUpForTheTest".ljust(30, "x")
    body_with_checksum = body + encode(zlib.crc32(body.encode()), BASE62, 6)
    payload = bytes.fromhex("0488ade4") + bytes(74)
    wallet_key = encode(
        int.from_bytes(
            payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
        ),
        BASE58,
        111,
    )
    tokens = {
        "github": f"ghp_{body_with_checksum}",
        "npm": f"npm_{body_with_checksum}",
        "wallet": wallet_key,
    }
    rows = [
        (n, f"{token} {token[:20]}Z{token[21:]}")
        for n, token in enumerate(tokens.values())
    ]
    assert run_secret_scan(spark, rows) == [
        (n, [(kind, 0, len(token))]) for n, (kind, token) in enumerate(tokens.items())
    ]


def test_private_key_requires_body_and_matching_end_marker(spark):
    pem_block = (
        "-----BEGIN EC PRIVATE KEY-----\n"
        + "MadeUp" * 12
        + "\n-----END EC PRIVATE KEY-----"
    )
    rows = [
        (1, pem_block),
        (2, pem_block[:-10]),
        (3, pem_block.replace("PRIVATE", "PUBLIC")),
    ]
    assert run_secret_scan(spark, rows) == [
        (1, [("private_key", 0, len(pem_block))]),
        (2, []),
        (3, []),
    ]


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{LONG_TEXT} passwd:12345678"),
        (2, "a" * 200_000),
        (3, "token" * 20_000),
    ]
    assert run_secret_scan(spark, rows, "secrets") == sort_rows(
        (doc_id, brute_force_secret_scan(text or "")) for doc_id, text in rows
    )
    assert run_secret_scan(spark, []) == []
