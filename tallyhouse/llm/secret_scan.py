"""Detect credentials in text using known patterns and entropy analysis.

Known patterns are always reported. In addition, every long token drawn from one character set is a
candidate. Spans where the Shannon entropy of a sliding window approaches that of random characters
are reported, unless the token matches the allow-list.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallyhouse.llm.columns import text_or_empty

_CONTEXT_CHARACTERS = 40


class SecretPattern(NamedTuple):
    """A regex for a known secret format, whose `group` needs at least `min_length` characters."""

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 0


class EntropyRule(NamedTuple):
    """A character class and the entropy threshold, in bits, for flagging a window as random.

    A token must also match the `telltale` regex, which excludes ordinary words and numbers.
    """

    kind: str
    characters: str
    window: int
    min_entropy: float
    telltale: str


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        group=2,
        min_length=6,
    ),
    SecretPattern("access", re.compile("AKIA[A-Z0-9]{16,}")),
    SecretPattern("hex", re.compile("[0-9a-f]{24,}")),
)

ENTROPY_RULES = (
    EntropyRule("entropy_hex", "0-9a-fA-F", 20, 3.0, "[0-9][a-fA-F]"),
    EntropyRule(
        "entropy_base64", "A-Za-z0-9+/_-", 24, 4.05, "[0-9][A-Za-z]|[a-z][A-Z]{2}"
    ),
)

# Known high-entropy false positives. Each pattern is matched against a token and its preceding
# context, and applies only if the match overlaps the token.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i)\b(commit|checksum|digest|etag|md5|sha-?(1|256|384|512))\W{1,4}\w",
    r";base64,.",
    r"(?i)example|placeholder|abcdefgh|01234567|12345678",
)


@dataclass(frozen=True)
class SecretScanner:
    """A pattern- and entropy-based scanner. The allow-list never suppresses a known pattern."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    alphabets: Sequence[EntropyRule] = ENTROPY_RULES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add `secrets`: spans of `kind`, `start` and exclusive `end`, as code point offsets.

        Spans are sorted by start, then by kind in configuration order; different kinds may overlap.
        Null text yields no spans. Rows are scanned independently and without a shuffle, so null ids
        and duplicate rows need no special handling.
        """

        @arrow_udf("array<struct<kind: string, start: long, end: long>>")
        def find_secrets(texts: pa.Array) -> pa.Array:
            span_type = pa.struct(
                {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
            )
            return pa.array(
                [self._spans(text.as_py()) for text in texts], pa.list_(span_type)
            )

        return docs.withColumn(
            "secrets", find_secrets(make_valid_utf8(text_or_empty()))
        )

    def _spans(self, text: str) -> list[tuple[str, int, int]]:
        spans = [
            (rule.kind, *match.span())
            for rule in self.shapes
            for match in rule.pattern.finditer(text)
            if len(match[rule.group]) >= rule.min_length
        ]
        spans += [
            (rule.kind, candidate.start() + start, candidate.start() + end)
            for rule in self.alphabets
            for candidate in re.finditer(f"[{rule.characters}]{{{rule.window},}}", text)
            if re.search(rule.telltale, candidate[0])
            and not self._is_allowed(candidate)
            for start, end in _find_high_entropy_spans(candidate[0], rule)
        ]
        return sorted(spans, key=lambda span: span[1])

    def _is_allowed(self, candidate: re.Match) -> bool:
        context_start = max(candidate.start() - _CONTEXT_CHARACTERS, 0)
        return any(
            match.end() > candidate.start()
            for pattern in self.allow_list
            for match in re.compile(pattern).finditer(
                candidate.string, context_start, candidate.end()
            )
        )


def sliding_entropy(token: str, window: int) -> Iterator[float]:
    """Yield each window's entropy in bits, updated incrementally from the two changed counts."""
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts, term_sum = Counter(), 0.0
    for position, incoming_char in enumerate(token):
        counts[incoming_char] += 1
        term_sum += terms[counts[incoming_char]] - terms[counts[incoming_char] - 1]
        if position + 1 >= window:
            yield math.log2(window) - term_sum / window
            outgoing_char = token[position + 1 - window]
            counts[outgoing_char] -= 1
            term_sum += terms[counts[outgoing_char]] - terms[counts[outgoing_char] + 1]


def _find_high_entropy_spans(token: str, rule: EntropyRule) -> list[list[int]]:
    spans = []
    for start, entropy in enumerate(sliding_entropy(token, rule.window)):
        if entropy < rule.min_entropy:
            continue
        if spans and start <= spans[-1][1]:
            spans[-1][1] = start + rule.window
        else:
            spans.append([start, start + rule.window])
    return spans
