"""Aho-Corasick matching of a weighted lexicon against text normalized to undo obfuscated spellings."""

import re
import unicodedata
from collections.abc import Iterable, Sequence

import ahocorasick

# Cyrillic and Greek letters that look like Latin ones.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВβΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝп",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak substitutions. Since 1 can stand for either i or l, all three normalize to the same letter.
_LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "l": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
_LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}
# Soft hyphen and zero-width characters.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

_FOLD_UNICODE = str.maketrans(
    {glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs}
    | dict.fromkeys(_INVISIBLE_CHARS)
)
_FOLD_SYMBOLS = str.maketrans(_LEET_SYMBOLS)
_FOLD_ASCII = bytes(
    ord(
        _LEET_DIGITS.get(
            chr(byte), chr(byte) if byte > 127 or chr(byte).isalnum() else " "
        )
    )
    for byte in range(256)
)
_UNCOMMON_CHAR = re.compile(r"[^\x00-\x7F\xC0-\xD6\xD8-\xF6\xF8-\xFF]")
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7F\w]")
# Match one or two symbols before a letter or digit, or a trailing "$$". Any other run of symbols is punctuation.
_SYMBOLS_IN_WORD = re.compile(r"[@$!](?<![@$!].)(?:[@$!]?(?=[a-z0-9])|\$(?![@$!]))")

STEM_WILDCARD = "*"


def fold(text: str) -> str:
    """Normalize text to a canonical lowercase spelling, with a single space before and after each word."""
    if _UNCOMMON_CHAR.search(text):
        text = _NON_ASCII_PUNCTUATION.sub(
            " ", unicodedata.normalize("NFKC", text).translate(_FOLD_UNICODE)
        )
    text = text.lower()
    if any(symbol in text for symbol in _LEET_SYMBOLS):
        text = _SYMBOLS_IN_WORD.sub(
            lambda match: match[0].translate(_FOLD_SYMBOLS), text
        )
    return b" ".join([b"", *text.encode().translate(_FOLD_ASCII).split(), b""]).decode()


class TermMatcher:
    """Finds terms in text normalized by ``fold``. A term is a word or phrase; a trailing ``*`` makes it a prefix."""

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str] = ()):
        term_ids_by_pattern: dict[str, list[int]] = {}
        for term_id, term in enumerate(terms):
            term_ids_by_pattern.setdefault(
                fold(term)[: -1 if term.endswith(STEM_WILDCARD) else None], []
            ).append(term_id)
        term_ids_by_pattern |= {fold(phrase): [] for phrase in exceptions}
        self._automaton = ahocorasick.Automaton()
        for pattern, term_ids in term_ids_by_pattern.items():
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), term_ids))
        self._automaton.make_automaton()

    def hits(self, folded_text: str) -> list[tuple[int, int]]:
        """Return (term index, start offset) for each match that is not contained in an exception phrase."""
        if not len(self._automaton):
            return []
        matches = [
            (end - length + 2, -end, term_ids)
            for end, (length, term_ids) in self._automaton.iter(folded_text)
        ]
        term_hits, exception_end = [], -1
        for start, negated_end, term_ids in sorted(matches):
            if not term_ids:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                term_hits += [(term_id, start) for term_id in term_ids]
        return term_hits
