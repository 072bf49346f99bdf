"""Candidate PII span extraction and the weak supervision labelers that vote on candidates."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
LABELERS = ("strict_pattern", "check_digits", "gazetteer", "cue_word", "counter_cue")
YES, ABSTAIN, NO = 1, 0, -1

_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 3
_LOCAL_PART = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_LETTERS = re.compile(r"[^\W\d_]+")

# Gazetteers: common given names, email TLDs, shared mailboxes, street types and API key prefixes.
_GIVEN_NAMES = frozenset(
    """ahmed alice ana andreas anna anne antonio barbara bob camille carlos carmen charles claire daniel david
    elizabeth emily emma fatima francisco george hans isabel jacques james jane javier jean jennifer jessica john
    jose josé joseph juan julia jürgen karen klaus laura linda lisa louis lucas lucía luis manuel maria maría marie
    mary matthew michael michel mohammed monika nathalie nicolas olivia pablo patricia paul peter philippe pierre
    richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
_EMAIL_TLDS = frozenset("com de edu es eu fr gov info io net org uk".split())
_SHARED_MAILBOXES = frozenset(
    "admin contact info noreply sales support webmaster".split()
)
_STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Road Rd Street St Way".split()
)
_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "eyJ",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Context words indicating that the number or code that follows is not PII.
_COUNTER_CUES = frozenset(
    "build checksum commit hash invoice isbn md order release revision serial sha version".split()
)


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _words(value: str) -> list[str]:
    return _LETTERS.findall(value.lower()) or [""]


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or "0") <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _looks_random(value: str) -> bool:
    return len(set(value)) >= min(len(value) // 2, 10) and 0 < len(
        _extract_digits(value)
    ) < len(value)


def _email_vote(value: str) -> int:
    words = _words(value)
    return NO if words[0] in _SHARED_MAILBOXES else int(words[-1] in _EMAIL_TLDS)


@dataclass(frozen=True)
class PiiKind:
    """Candidate extraction and labeling rules for one kind of PII.

    ``trigger`` is a cheap prefilter regex that matches every text containing a candidate. ``loose`` extracts
    candidates: its capture group if it has one, otherwise the full match. The other fields configure the labelers.
    """

    trigger: str
    loose: str | None
    cues: str
    strict: str | None = None
    check: Callable[[str], bool] | None = None
    gazetteer: Callable[[str], int] | None = None


_DIGIT = "[0-9]"
_NAME = "[A-ZÀ-Þ][a-zß-ÿ]{1,30}"
_SPELLED_AT = r" ?[\[(]at[\])] ?"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

KINDS = {
    "email": PiiKind(
        "@",
        None,
        "contact courriel correo email mail write",
        r".+\.[A-Za-z]{2,}",
        gazetteer=_email_vote,
    ),
    "ip": PiiKind(
        _DIGIT,
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        "address client host ip login server",
        r"[1-9][0-9]{0,2}(\.(0|[1-9][0-9]{0,2})){3}",
        _is_ip,
        lambda value: -value.startswith(("0.", "10.", "127.", "192.168.", "255.")),
    ),
    "card": PiiKind(
        _DIGIT,
        r"[0-9](?:[ -]?[0-9])++",
        "amex card carte credit karte mastercard tarjeta visa",
        r"[0-9]{4}([ -]?[0-9]{4}){3}|[0-9]{15}",
        _is_card,
        lambda value: int(
            value.startswith(("34", "37", "4", "51", "52", "53", "54", "55", "6011"))
        ),
    ),
    "phone": PiiKind(
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        "call fax mobile phone tel telefon teléfono téléphone",
        r"\+[1-9][0-9]{0,2}[ .-]?(\([0-9]{1,4}\) ?)?[0-9 .-]{6,}",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
        lambda value: int(
            value.startswith(
                ("+1", "+33", "+34", "+39", "+44", "+49", "+52", "+81", "+86", "+91")
            )
        ),
    ),
    "secret": PiiKind(
        _DIGIT,
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
        "api apikey auth bearer credential key password secret token",
        check=_looks_random,
        gazetteer=lambda value: int(value.startswith(_KEY_PREFIXES)),
    ),
    "iban": PiiKind(
        _DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        "account bank compte cuenta iban konto",
        check=_is_iban,
        gazetteer=lambda value: int(
            value.startswith(
                ("AT", "BE", "CH", "DE", "ES", "FR", "GB", "IT", "NL", "PT")
            )
        ),
    ),
    "national_id": PiiKind(
        _DIGIT,
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        "security social ssn taxpayer",
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    "local_phone": PiiKind(
        _DIGIT,
        r"(?<![\w+-])(?:\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}|0[0-9](?:[ .][0-9]{2}){4})(?![\w-])",
        "call fax mobile phone tel telefon teléfono téléphone",
        r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}|0[1-9]([ .][0-9]{2}){4}",
    ),
    "ipv6": PiiKind(
        _DIGIT,
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){3,7}(?![\w:])",
        "address client host ip ipv server",
        r"[23][0-9A-Fa-f]{3}:.+",
    ),
    "birth_date": PiiKind(
        _DIGIT,
        r"(?<![\w.])(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b",
        "birth birthday born dob geboren nacida nacido né née",
    ),
    "address": PiiKind(
        _DIGIT,
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_NAME}){{2,4}}\b",
        "address deliver lives resides ship",
        gazetteer=lambda value: YES if value.split()[-1] in _STREET_TYPES else NO,
    ),
    "spelled_email": PiiKind(
        r"[\[(]at[\])]",
        rf"(?<![\w.])[\w.]++{_SPELLED_AT}[\w-]++(?:{_SPELLED_DOT}[\w-]++)+",
        "contact courriel correo email mail write",
        r".+\bdot\b.+",
        gazetteer=_email_vote,
    ),
    "name": PiiKind(
        "[A-ZÀ-Þ][a-zß-ÿ]+ [A-ZÀ-Þ][a-zß-ÿ]",
        rf"\b(?=({_NAME} {_NAME})\b)",
        "dear dr frau herr madame monsieur mr mrs ms name named señor señora signed",
        gazetteer=lambda value: int(_words(value)[0] in _GIVEN_NAMES),
    ),
}


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield offsets of leftmost non-overlapping emails. Scanning outward from the ``@`` guarantees linear time."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def find_candidates(text: str, kind: str) -> Iterator[Span]:
    """Yield candidate spans of the given kind. For ``BASE_KINDS``, skip those that fail validation."""
    pattern = KINDS[kind].loose
    validator = KINDS[kind].check
    offsets = (
        (match.span(match.re.groups) for match in re.finditer(pattern, text))
        if pattern
        else _find_emails(text)
    )
    for start, end in offsets:
        if kind not in BASE_KINDS or validator is None or validator(text[start:end]):
            yield Span(kind, start, end)


def apply_labelers(text: str, span: Span) -> list[int]:
    """Return each labeler's vote on a candidate span, in ``LABELERS`` order."""
    kind = KINDS[span.kind]
    value = text[span.start : span.end]
    context = set(
        _words(text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start])[
            -_CONTEXT_WORDS:
        ]
    )
    return [
        YES if kind.strict and re.fullmatch(kind.strict, value) else ABSTAIN,
        (YES if kind.check(value) else NO) if kind.check else ABSTAIN,
        kind.gazetteer(value) if kind.gazetteer else ABSTAIN,
        ABSTAIN if context.isdisjoint(kind.cues.split()) else YES,
        ABSTAIN if context.isdisjoint(_COUNTER_CUES) else NO,
    ]


def extract_span_features(text: str, span: Span) -> list[int]:
    """Return the features not covered by the labelers: the one-hot encoded kind and four shape and context flags."""
    value = text[span.start : span.end]
    prefix = text[max(span.start - 3, 0) : span.start]
    flags = (
        len(value) >= 16,
        2 * len(_extract_digits(value)) > len(value),
        "=" in prefix or ":" in prefix,
        '"' in prefix,
    )
    return [*(int(span.kind == kind) for kind in KINDS), *map(int, flags)]
