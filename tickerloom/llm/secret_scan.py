"""Detect credentials in text using known patterns and Shannon entropy.

Keys and tokens are long strings drawn almost uniformly from a small alphabet. Every long run of a character class is
therefore a candidate and is scanned with a sliding window. Spans where the window's entropy is close to that of random
text from the same class are reported, unless the candidate matches the allow-list.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.columns import text_or_empty
from tickerloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


class SecretPattern(NamedTuple):
    """A known secret format. The full match is reported if its capture group has at least `min_chars` characters."""

    kind: str
    pattern: str
    min_chars: int


class CharacterClass(NamedTuple):
    """An alphabet and the minimum entropy, in bits per character, at which a window is considered random."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)

# Ordered from smallest alphabet to largest. Each threshold is slightly below the mean entropy of random windows.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 24, 3.1),
    CharacterClass("entropy_upper", "0-9A-Z", 20, 3.5),
    CharacterClass("entropy_base64", r"0-9A-Za-z+/_\-", 20, 3.85),
)

# Known false positives: plain words and paths, UUIDs, integrity hashes, placeholders and sequential characters.
ALLOW_LIST = (
    r"^[^0-9]*$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefgh|01234567|12345678",
)

SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end) spans with zero-based character offsets, end exclusive.

    Spans are sorted by start, then by the order of their kinds in `SECRET_PATTERNS` and `char_classes`. Every pattern
    match is reported in full, so an assignment spans both its name and its value. A high-entropy span is skipped if
    an `allow_list` pattern matches in its enclosing candidate, or if spans of earlier kinds cover it. Null and empty
    texts have no spans. Each row is scanned independently in linear time, with no shuffle.
    """

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def find_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(char_classes, allow_list)
        for texts in batches:
            yield pa.array([scanner.spans(text.as_py()) for text in texts], SPAN_TYPE)

    return docs.withColumn("secrets", find_secrets(F.make_valid_utf8(text_or_empty())))


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the entropy of each sliding window in bits per character, computed incrementally."""
    deltas = [
        (count + 1) * math.log2(count + 1) - count * math.log2(count or 1)
        for count in range(window_size)
    ]
    counts: Counter[str] = Counter()
    sum_n_log_n = 0.0
    for position, incoming in enumerate(text):
        if position >= window_size:
            outgoing = text[position - window_size]
            counts[outgoing] -= 1
            sum_n_log_n -= deltas[counts[outgoing]]
        sum_n_log_n += deltas[counts[incoming]]
        counts[incoming] += 1
        if position >= window_size - 1:
            yield math.log2(window_size) - sum_n_log_n / window_size


class _SecretScanner:
    def __init__(
        self, char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
    ) -> None:
        self._shapes = [
            (rule, re.compile(rule.pattern, re.ASCII)) for rule in SECRET_PATTERNS
        ]
        self._classes = [
            (cc, re.compile(f"[{cc.alphabet}]{{{cc.window},}}")) for cc in char_classes
        ]
        self._allowed = [re.compile(pattern, re.ASCII) for pattern in allow_list]
        alphabet = "".join(cc.alphabet for cc in char_classes)
        self._candidate = re.compile(
            f"(?<![{alphabet}])[{alphabet}]{{{min(cc.window for cc in char_classes)},}}"
        )

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        findings = [
            (rule.kind, *match.span())
            for rule, pattern in self._shapes
            for match in pattern.finditer(text)
            if len(match[1]) >= rule.min_chars
        ]
        covered_mask = bytearray(len(text))
        for _, start, end in findings:
            covered_mask[start:end] = b"\1" * (end - start)
        for kind, start, end in self._random_stretches(text):
            if covered_mask.find(0, start, end) >= 0:
                findings.append((kind, start, end))
                covered_mask[start:end] = b"\1" * (end - start)
        return sorted(findings, key=lambda span: span[1])

    def _random_stretches(self, text: str) -> Iterator[tuple[str, int, int]]:
        for candidate in self._candidate.finditer(text):
            if any(pattern.search(candidate[0]) for pattern in self._allowed):
                continue
            for char_class, pattern in self._classes:
                for run in pattern.finditer(text, *candidate.span()):
                    for start, end in _find_high_entropy_spans(run[0], char_class):
                        yield char_class.kind, run.start() + start, run.start() + end


def _find_high_entropy_spans(text: str, char_class: CharacterClass) -> list[list[int]]:
    """Return the spans of windows that meet the class's entropy threshold, merging overlapping or adjacent ones."""
    spans: list[list[int]] = []
    for start, entropy in enumerate(window_entropies(text, char_class.window)):
        if entropy < char_class.min_bits:
            continue
        if spans and start <= spans[-1][1]:
            spans[-1][1] = start + char_class.window
        else:
            spans.append([start, start + char_class.window])
    return spans
