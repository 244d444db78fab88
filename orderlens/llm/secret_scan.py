"""Detect and redact credentials in text using known patterns and sliding-window entropy.

The scan runs in a single pass and requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import ArrayType

from orderlens.llm.rows import annotate
from orderlens.schemas import LONG, STRING, record

SPANS_TYPE = ArrayType(record(kind=STRING, start=LONG, end=LONG))


class Span(NamedTuple):
    """A detected secret, located by zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class CredentialPattern:
    """A known credential format. Group 1 of ``pattern`` is the credential, with minimum length ``shortest``."""

    kind: str
    pattern: re.Pattern[str]
    shortest: int


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags a run if any ``window`` consecutive characters reach ``bits`` per character.

    A run shorter than ``window`` but at least ``shortest`` long is treated as a single window. Its threshold
    is scaled in proportion to the maximum entropy of a window, which is log2 of its length.
    """

    kind: str
    run: re.Pattern[str]
    window: int
    bits: float
    shortest: int = 20

    def looks_random(self, run: str) -> bool:
        window, threshold = self.window, self.bits
        if self.shortest <= len(run) < window:
            window, threshold = len(run), threshold * math.log2(len(run)) / math.log2(
                window
            )
        return any(entropy >= threshold for entropy in window_entropies(run, window))


CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        shortest=8,
    ),
    CredentialPattern("access", re.compile(r"(AKIA[A-Z0-9]+)"), shortest=16),
    CredentialPattern("hex", re.compile(r"([0-9a-f]{32,})"), shortest=32),
)

# Smallest alphabet first. Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", re.compile(r"[0-9A-Fa-f]+"), window=24, bits=3.1),
    CharacterClass("entropy_base32", re.compile(r"[A-Z0-9]+"), window=20, bits=3.5),
    CharacterClass(
        "entropy_base64", re.compile(r"[A-Za-z0-9+/_-]+={0,2}"), window=24, bits=4.0
    ),
)

# Known false positives: strings that can have high entropy but are not secrets.
ALLOW_LIST = (
    r"[0-9_/+-]+",  # numbers and dates
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
    r"(?:[A-Z]?[a-z]{2,}+){1,}+[0-9]{0,4}",  # words and camel-case names
    r"[_/+-]*+(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[a-z])?[0-9]*+(?:[_/+=-]++|\Z))++",  # paths, slugs and constants
    r"sha(?:1|256|384|512)-.*",  # integrity checksums
    r"(?i:.*(?:example|placeholder|abcdefgh|01234567).*)",  # placeholders and sequential characters
)

_CANDIDATE_CHARACTER = "[A-Za-z0-9+/_-]"


def window_entropies(run: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of ``window`` characters.

    For character counts c, the entropy is log2(window) - sum(c log2 c) / window. It is updated
    incrementally because each step changes only two counts.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    counts: Counter[str] = Counter()
    total = 0.0
    for position, incoming_char in enumerate(run):
        if position >= window:
            outgoing_char = run[position - window]
            counts[outgoing_char] -= 1
            total -= terms[counts[outgoing_char] + 1] - terms[counts[outgoing_char]]
        total += terms[counts[incoming_char] + 1] - terms[counts[incoming_char]]
        counts[incoming_char] += 1
        if position >= window - 1:
            yield math.log2(window) - total / window


class SecretRules:
    """Pattern and entropy rules for detecting secrets.

    Matches of ``patterns`` are always reported. In addition, every long string of key characters is a
    candidate, and each run of one of the ``character_classes`` within it is reported in full if it contains
    a high-entropy window. A run is suppressed if it or its candidate fully matches an ``allow_list`` pattern,
    or if earlier findings already cover it. Candidates end at ``=``, so an allow-listed name cannot suppress
    the value assigned to it.

    By default, a pattern finding spans only the credential, which is the part that redaction masks. With
    ``whole_matches`` it spans the entire match, so an assignment includes its name.
    """

    def __init__(
        self,
        patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
        character_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        allow_list: Sequence[str] = ALLOW_LIST,
        whole_matches: bool = False,
    ):
        self._shapes = tuple(patterns)
        self._reported_group = 0 if whole_matches else 1
        self._classes = tuple(character_classes)
        self._allow_list = [re.compile(pattern) for pattern in allow_list]
        min_length = min(
            (
                min(char_class.window, char_class.shortest)
                for char_class in character_classes
            ),
            default=1,
        )
        self._candidate = re.compile(
            f"(?<!{_CANDIDATE_CHARACTER}){_CANDIDATE_CHARACTER}{{{min_length},}}=*"
        )

    def find(self, text: str) -> list[Span]:
        """Return findings sorted by start offset, then by rule order. Findings may overlap."""
        spans = [
            Span(rule.kind, *match.span(self._reported_group))
            for rule in self._shapes
            for match in rule.pattern.finditer(text)
            if len(match[1]) >= rule.shortest
        ]
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        for span in self._random_runs(text):
            if 0 in covered[span.start : span.end]:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
        return sorted(spans, key=lambda span: span.start)

    def _random_runs(self, text: str) -> Iterator[Span]:
        for candidate in self._candidate.finditer(text):
            if self._is_allowed(candidate[0]):
                continue
            for char_class in self._classes:
                for run in char_class.run.finditer(text, *candidate.span()):
                    if char_class.looks_random(run[0]) and not self._is_allowed(run[0]):
                        yield Span(char_class.kind, *run.span())

    def _is_allowed(self, value: str) -> bool:
        return any(pattern.fullmatch(value) for pattern in self._allow_list)


def find_secrets(
    documents: DataFrame, rules: SecretRules | None = None, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the (kind, start, end) of every finding in the full text, in code points.

    Rows are scanned independently, including duplicates, and empty input produces empty output. Null and
    empty texts have no findings. Other columns pass through; an existing ``secrets`` column is replaced.
    """
    rules = rules or SecretRules()
    return annotate(
        documents,
        text_col,
        record(secrets=SPANS_TYPE),
        lambda: lambda text: (rules.find(text),),
    )


def redact_secrets(
    documents: DataFrame,
    rules: SecretRules | None = None,
    text_col: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add ``secrets`` as in :func:`find_secrets` and replace each finding in the text with ``mask``.

    Overlapping findings are merged into one mask. Offsets in ``secrets`` refer to the original text.
    Null texts and texts without findings are unchanged.
    """
    rules = rules or SecretRules()

    def redact(text: str) -> tuple:
        spans = rules.find(text)
        segments, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                segments += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return ((spans, "".join(segments) + text[cursor:] if spans else None),)

    scanned_df = annotate(
        documents,
        text_col,
        record(secrets=record(spans=SPANS_TYPE, redacted=STRING)),
        lambda: redact,
    )
    return scanned_df.withColumns(
        {
            text_col: coalesce("secrets.redacted", text_col),
            "secrets": col("secrets.spans"),
        }
    )
