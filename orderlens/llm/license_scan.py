"""Find short license notices in texts, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every occurrence
contains at least one exact seed. An Aho-Corasick automaton finds all seeds in a single pass, and fuzzy
matching runs only on a small window around each hit. No shuffle is needed.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from orderlens.llm.rows import annotate
from orderlens.schemas import DOUBLE, INT, LONG, STRING, record

FINDINGS_SCHEMA = record(
    n_words=LONG,
    notices=ArrayType(
        record(
            label=STRING,
            phrase=STRING,
            word=LONG,
            start=LONG,
            end=LONG,
            edits=INT,
            similarity=DOUBLE,
        )
    ),
)

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def normalize_words(text: str) -> str:
    """Lowercase ASCII letters and join the text's words with single spaces."""
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, with the maximum edit distance allowed for a match.

    ``lookalikes`` are known false positives: phrases within that distance that mean something else.
    """

    label: str
    phrase: str
    max_edits: int
    lookalikes: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < len(normalize_words(self.phrase)):
            raise ValueError(
                f"{self.phrase!r} cannot be matched with {self.max_edits} edits"
            )

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Split the normalized phrase into ``max_edits + 1`` seeds and yield each with its end offset."""
        phrase = normalize_words(self.phrase)
        n_seeds = self.max_edits + 1
        for start, end in pairwise(
            len(phrase) * i // n_seeds for i in range(n_seeds + 1)
        ):
            yield phrase[start:end], end


# Names and standard phrases of common licenses, allowing about one edit per ten characters.
NOTICES = (
    Notice(
        "mit",
        "mit license",
        1,
        lookalikes=("bit license", "git license", "kit license"),
    ),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "bsd license", 0),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by", "licensed under cc by", 1),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


class NoticeFinder:
    """Find notices by exact seed search followed by fuzzy regex verification."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = list(notices)
        self._phrases = [normalize_words(notice.phrase) for notice in notices]
        self._lookalikes = [
            set(map(normalize_words, notice.lookalikes)) for notice in notices
        ]
        self._patterns = [
            [
                _compile_fuzzy_pattern(phrase, edits)
                for edits in range(notice.max_edits + 1)
            ]
            for notice, phrase in zip(notices, self._phrases)
        ]
        self._seeds = ahocorasick.Automaton()
        for notice_idx, notice in enumerate(notices):
            for seed, end in notice.seeds():
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, end)]
                )
        self._seeds.make_automaton()

    def __call__(self, text: str) -> tuple[int, list[tuple]]:
        """Return the ``FINDINGS_SCHEMA`` values for one text."""
        normalized = normalize_words(text)
        n_words = normalized.count(" ") + bool(normalized)
        if not (matches := self._matches(normalized)):
            return n_words, []
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        normalized_starts = list(
            accumulate((end - start + 1 for start, end in spans), initial=0)
        )
        findings = []
        for start, end, notice_idx, edits in matches:
            first_word, last_word = (
                bisect_right(normalized_starts, offset) - 1
                for offset in (start, end - 1)
            )
            notice = self._notices[notice_idx]
            similarity = 1 - edits / len(self._phrases[notice_idx])
            findings.append(
                (
                    notice.label,
                    notice.phrase,
                    first_word,
                    spans[first_word][0],
                    spans[last_word][1],
                    edits,
                    similarity,
                )
            )
        return n_words, findings

    def _matches(self, normalized: str) -> list[tuple[int, int, int, int]]:
        """Return matches as (start, end, notice index, edits).

        When matches of one notice overlap, exact matches are always kept; otherwise fewer edits take priority.
        """
        hits = self._seeds.iter(normalized) if self._notices else ()
        candidates = {
            (notice_idx, hit_end + 1 - end)
            for hit_end, entries in hits
            for notice_idx, end in entries
        }
        verified = {
            match
            for notice_idx, start in candidates
            if (match := self._verify(normalized, notice_idx, start))
        }
        matches, covered = [], set()
        for edits, start, end, notice_idx in sorted(verified):
            positions = {(notice_idx, offset) for offset in range(start, end)}
            if not edits or (
                covered.isdisjoint(positions)
                and normalized[start:end] not in self._lookalikes[notice_idx]
            ):
                covered |= positions
                matches.append((start, end, notice_idx, edits))
        return sorted(matches)

    def _verify(
        self, normalized: str, notice_idx: int, start: int
    ) -> tuple[int, int, int, int] | None:
        """Return the match with the fewest edits, if any, near ``start``, where an exact match would begin."""
        patterns = self._patterns[notice_idx]
        max_edits = len(patterns) - 1
        window_start = max(start - max_edits, 0)
        window_end = start + len(self._phrases[notice_idx]) + max_edits
        # Pad with spaces only at the text boundaries, so that a truncated word never matches as a whole word.
        window = (
            (normalized[window_start - 1] if window_start else " ")
            + normalized[window_start : window_end + 1]
            + " " * (window_end >= len(normalized))
        )
        best_match = None
        for edits in range(max_edits, -1, -1):
            if not (match := patterns[edits].search(window)):
                break
            best_match = (
                edits,
                window_start - 1 + match.start(),
                window_start - 1 + match.end(),
                notice_idx,
            )
        return best_match


def _compile_fuzzy_pattern(phrase: str, max_edits: int) -> regex.Pattern[str]:
    return regex.compile(
        rf"(?<= )(?! )(?:{regex.escape(phrase)}){{e<={max_edits}}}(?<! )(?= )"
    )


def find_notices(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of all notice matches in the full text, ordered by position.

    Notices match whole words, ignoring ASCII case and any ASCII punctuation between words. Each finding
    has the notice's ``label`` and ``phrase``, the zero-based index of its first ``word``, its ``start`` and
    ``end`` as code point offsets in the original text, its edit distance from the phrase (``edits``), and
    ``similarity``, which is one minus the ratio of edits to the normalized phrase length.

    Every row gets a result, including duplicates, and empty input gives an empty result. Null and empty
    texts have no words and no findings. Other columns pass through unless their names collide with the
    output columns.
    """
    notices = tuple(notices)
    return annotate(documents, text_col, FINDINGS_SCHEMA, lambda: NoticeFinder(notices))
