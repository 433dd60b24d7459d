"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import base64
import hashlib
import random
import re
import string

import pytest

from quayside.llm import SecretScanner, vocabulary_path
from quayside.llm.jobs import BYTE_RANKS
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import to_multiset, collect_rows

RANDOM_KEY = "q7Zk2XvB9wLr4TnY8sHd3JfM6gPc"
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
PATTERNS = {
    "assign": (
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(vocabulary_path(BYTE_RANKS))


def test_pattern_spans_match_reference_regexes(spark, scanner):
    rng = random.Random(7)
    parts = ["Token", "api_key", "paſſword", "to\N{KELVIN SIGN}en", *"=: \"'\n😀Zx"]
    parts += ["AKIA", "A1B2C3D4", "0a1b2c3d"]
    rows = [(n, "".join(rng.choices(parts, k=120))) for n in range(2_000)]
    rows += [*EDGE_CASE_ROWS, (-1, f"{LONG_TEXT} password: hunter22")]
    spans_df = documents(spark, rows).select("doc_id", scanner.spans().alias("spans"))
    actual = to_multiset(
        spans_df.selectExpr("doc_id", "inline(spans)").filter("kind != 'random'")
    )
    assert {kind for _, kind, _, _ in actual} == set(PATTERNS)
    assert actual == to_multiset(
        (doc_id, kind, *match.span())
        for doc_id, text in rows
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def test_detects_random_strings_by_tokenization(scanner):
    rng = random.Random(8)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(500)]
    detected = [
        scanner.find(f"é {key}.") == [("random", 2, len(key) + 2, 2)] for key in keys
    ]
    assert sum(detected) >= 490


@pytest.mark.parametrize(
    "harmless",
    [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "getAbstractSingletonProxyFactoryBean",
        "usr/lib/x86_64-linux-gnu/qt5/qml",
        "2024-03-01T10-00-00_000123",
        "4709559030084884123456",
        pytest.param("there" * 400_000, id="endless word"),
        "123e4567-e89b-12d3-a456-426614174000",
        "order/123e4567-e89b-12d3-a456-426614174000/items",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        hashlib.sha1(b"made up").hexdigest().upper(),
        "sha256-" + base64.b64encode(hashlib.sha256(b"made up").digest()).decode(),
        f"checksum: {RANDOM_KEY}",
    ],
)
def test_words_identifiers_and_digests_are_not_flagged(scanner, harmless):
    assert scanner.find(f"see {harmless} here") == []


def test_redaction_masks_each_secret_once_and_preserves_other_text(spark, scanner):
    cases = {
        f'😀 token = "{"0a1b" * 10}" and {RANDOM_KEY}!': '😀 token = "[SECRET]" and [SECRET]!',
        "secret: short": "secret: short",
        "": "",
        None: None,
    }
    docs_df = documents(spark, list(enumerate(cases)))
    assert dict(collect_rows(docs_df.select("text", scanner.redacted()))) == cases
    assert (
        documents(spark, []).select(scanner.redacted(), scanner.spans()).collect() == []
    )
