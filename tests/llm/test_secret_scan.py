import math
import random
from collections import Counter

import pytest

from tallyhouse.llm.secret_scan import SecretScanner, sliding_entropy
from tests.llm.corpus import make_numbered_docs, prose

# All keys, tokens and passwords in this file are dummy test values.
RANDOM_TOKEN = "q7Zr2LmX9vKp4TnB8wYc1HsD6gJf3RuE"
HEX = "9f3c1a7be04d58e26b1f7c90d3a4"


def detect_secrets(spark, *texts, scanner=SecretScanner()):
    rows = scanner.scan(make_numbered_docs(spark, texts)).orderBy("doc_id").collect()
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in rows
    ]


def test_sliding_entropy_matches_brute_force():
    text = "".join(random.Random(0).choices("aaabbc0123", k=500))
    windows = [Counter(text[start : start + 20]).values() for start in range(481)]
    expected = [-sum(n / 20 * math.log2(n / 20) for n in counts) for counts in windows]
    assert list(sliding_entropy(text, 20)) == pytest.approx(expected)
    assert list(sliding_entropy("short", 20)) == []


def test_known_patterns_require_minimum_length(spark):
    assert detect_secrets(
        spark,
        "😀 API_key\" = 'abc123' and passwd:12345",
        "AKIA" + "A" * 16 + " AKIA" + "A" * 15,
        "a" * 24 + " " + "b" * 23,
        "token=token: abcdef, ſecret=abcdef",
        None,
    ) == [
        [("assign", "API_key\" = 'abc123")],
        [("access", "AKIA" + "A" * 16)],
        [("hex", "a" * 24)],
        [],
        [],
    ]


def test_detects_high_entropy_spans_without_keyword(spark):
    standalone, embedded, assigned, plain = detect_secrets(
        spark,
        f"{prose(1, 5000)} {RANDOM_TOKEN}.",
        "x" * 200 + RANDOM_TOKEN + "x" * 200,
        f"token={HEX}",
        prose(2, 300)
        + " Donaudampfschifffahrtsgesellschaft 31415926535897932384 a1a1a1a1a1a1a1a1a1a1",
    )
    assert standalone == [("entropy_base64", RANDOM_TOKEN)]
    assert (
        len(embedded) == 1
        and RANDOM_TOKEN in embedded[0][1]
        and len(embedded[0][1]) < 50
    )
    assert [kind for kind, _ in assigned][0] == "assign"
    assert assigned[1:3] == [("hex", HEX), ("entropy_hex", HEX)]
    assert plain == []


def test_allow_list_suppresses_entropy_spans_but_not_known_patterns(spark):
    texts = (f"sha256-{RANDOM_TOKEN}", f"commit {HEX}", f"for example {RANDOM_TOKEN}")
    assert detect_secrets(spark, *texts) == [
        [],
        [("hex", HEX)],
        [("entropy_base64", RANDOM_TOKEN)],
    ]
    assert detect_secrets(spark, texts[0], scanner=SecretScanner(allow_list=())) != [[]]
