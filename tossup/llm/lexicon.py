"""Weighted lexicon matching using Aho-Corasick, with homoglyph and leetspeak normalization."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np

# Cyrillic and Greek homoglyphs of Latin letters, and leetspeak digits.
_HOMOGLYPHS = {
    **dict(zip("аАвВеЕкКмМнНоОрРсС", "aabbeekkmmhhooppcc", strict=True)),
    **dict(zip("тТуУхХіІјЈѕЅԁһӏԝ", "ttyyxxiijjssdhlw", strict=True)),
    **dict(zip("αΑΒεΕΖΗιΙκΚΜΝνοΟρΡτΤυΥΧıɡ", "aabeezhiikkmnvooppttuyxig", strict=True)),
    **dict(zip("0345789", "oeastbg", strict=True)),
}
# This digit can mean either "i" or "l", so it is resolved only when a match is verified.
_AMBIGUOUS_CHAR = "1"
# Symbols substituted for letters. An exclamation mark counts only before a word character.
_SYMBOL_TO_LETTER = {"@": "a", "$": "s"}
_EXCLAMATION_AS_I = re.compile(r"!(?=\w)")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and an allowlist of phrases within which matches are ignored.

    A term matches a whole word or phrase; a trailing ``*`` wildcard matches any suffix.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()


# Common abusive English terms. Words that also have a benign meaning get lower weights.
ENGLISH_ABUSE = Lexicon(
    weights={
        **dict.fromkeys(["asshole*", "fuck*"], 20.0),
        **dict.fromkeys(["go to hell", "kill yourself", "piece of shit"], 20.0),
        **dict.fromkeys(
            ["bastard*", "bitch*", "cretin*", "dumbass*", "idiot*", "imbecil*"], 12.0
        ),
        **dict.fromkeys(
            ["loser", "losers", "moron*", "scum", "scumbag*", "stupid"], 12.0
        ),
        **dict.fromkeys(
            ["clown", "disgusting", "dumb", "filth", "hate you", "jerk"], 6.0
        ),
        **dict.fromkeys(["pathetic", "shut up", "trash", "vermin", "worthless"], 6.0),
    },
    exceptions=(
        *[
            "circus clown",
            "clown fish",
            "dumb luck",
            "idiot proof",
            "jerk chicken",
            "knee jerk",
        ],
        *["out the trash", "pathetic fallacy", "pond scum", "soap scum"],
        *["trash bag*", "trash can*"],
    ),
)


def length_scale(n_words: np.ndarray) -> np.ndarray:
    """Return the length normalization divisor for a text's summed term weights.

    It grows with the square root of the length, so sustained abuse scores higher in longer texts
    while an isolated term is diluted: one of weight 20 scores 0.25 among 2,500 benign words.
    """
    return np.sqrt(1 + n_words / 100)


class TermMatcher:
    """Counts term occurrences in texts, in time independent of the number of terms.

    Matching uses two passes. Both normalize case, compatibility forms, homoglyphs and digits. The
    loose pass also strips accents and maps symbols to letters, which finds ``$túpid`` but would miss
    ``idiot$$$``. Each term's count is the maximum over the two passes.
    """

    def __init__(
        self, terms: Collection[str] = (), exceptions: Collection[str] = ()
    ) -> None:
        self._plain = _NormalizationTable(loose=False)
        self._loose = _NormalizationTable(loose=True)
        patterns_by_key: dict[str, list[tuple[str, int | None]]] = defaultdict(list)
        for term_index, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            pattern = (
                " " + " ".join(self.words(term)) + ("" if term.endswith("*") else " ")
            )
            patterns_by_key[_normalize_ambiguous_chars(pattern)].append(
                (pattern, term_index)
            )
        self._automaton = ahocorasick.Automaton()
        for key, patterns in patterns_by_key.items():
            self._automaton.add_word(key, (len(key), len(key.rstrip()), patterns))
        self._automaton.make_automaton()

    def words(self, text: str) -> list[str]:
        """Split ``text`` into words after plain normalization, replacing "1" with "i"."""
        normalized = unicodedata.normalize("NFKC", text).translate(self._plain)
        return normalized.replace(_AMBIGUOUS_CHAR, "i").split()

    def count(self, text: str) -> tuple[Counter[int], int]:
        """Return occurrence counts keyed by term index, and the text's word count."""
        normalized = unicodedata.normalize("NFKC", text)
        words = normalized.translate(self._plain).split()
        counts = self._count_in(words)
        substituted = _EXCLAMATION_AS_I.sub("i", normalized)
        if (
            substituted != text
            or not text.isascii()
            or any(symbol in text for symbol in _SYMBOL_TO_LETTER)
        ):
            counts |= self._count_in(substituted.translate(self._loose).split())
        return counts, len(words)

    def _count_in(self, words: list[str]) -> Counter[int]:
        term_matches = []
        exception_spans = []
        text = f" {' '.join(words)} "
        matches = (
            self._automaton.iter(_normalize_ambiguous_chars(text))
            if len(self._automaton)
            else ()
        )
        for last, (length, trimmed_length, patterns) in matches:
            start = last + 1 - length
            term_indices = [
                index
                for pattern, index in patterns
                if _matches_at(text, start, pattern)
            ]
            if None in term_indices:
                exception_spans.append((start + trimmed_length, start))
            else:
                term_matches.append((start + trimmed_length, start, term_indices))
        # Sort exceptions by end and take suffix minima of their starts to test match containment.
        exception_spans.sort()
        min_starts = [
            *accumulate((start for _, start in reversed(exception_spans)), min)
        ][::-1]
        counts: Counter[int] = Counter()
        for end, start, term_indices in term_matches:
            first = bisect_left(exception_spans, (end,))
            if first == len(exception_spans) or min_starts[first] > start:
                counts.update(term_indices)
        return counts


def _normalize_ambiguous_chars(text: str) -> str:
    """Map "l" and "1" to "i" so that the automaton treats all three as the same letter."""
    return text.replace("l", "i").replace(_AMBIGUOUS_CHAR, "i")


def _matches_at(text: str, start: int, pattern: str) -> bool:
    substring = text[start : start + len(pattern)]
    return substring == pattern or all(
        actual in (expected, _AMBIGUOUS_CHAR)
        for actual, expected in zip(substring, pattern, strict=True)
    )


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __init__(self, loose: bool) -> None:
        self._loose = loose

    def __missing__(self, code: int) -> str:
        character = chr(code)
        category = unicodedata.category(character)
        if self._loose:
            character = (
                _SYMBOL_TO_LETTER.get(character)
                or unicodedata.normalize("NFD", character)[0]
            )
        if category == "Cf" or (self._loose and category == "Mn"):
            normalized = ""
        elif character.isalnum() or category[0] == "M":
            normalized = _HOMOGLYPHS.get(character) or character.casefold()
        else:
            normalized = " "
        self[code] = normalized
        return normalized
