"""Find and mask personal data by expanding anchors.

One Aho-Corasick pass over a text finds the places where personal data can be: at
signs, plus signs, digits, URL schemes and words such as "account" or "password". At
each anchor a small parser works out where the item starts and ends, and validates it.
The time is in proportion to the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order of the result. The first four follow fixed patterns; the others need a cue.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "account", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@")
_IBAN = re.compile(r"[\s:.]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:[ ]?(?:number|num|no|nr)\b)?[ .:#]{0,3}([0-9](?:[ -]?[0-9]){5,17})(?![0-9])", re.IGNORECASE)
_SECRET = re.compile(r"""\s{0,2}[=:]\s{0,2}["']?([A-Za-z0-9_/+.-]{8,})""")
_ACCESS_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")

_CUES = {"iban": ("iban",), "account": ("account", "acct", "konto", "cuenta", "compte"),
         "secret": ("password", "passwd", "token", "secret", "api_key", "apikey")}


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for char in "0123456789":
        found.add_word(char, ("digit", 1))
    for text, kind in (("@", "email"), ("+", "phone"), ("://", "login"), ("AKIA", "access_key")):
        found.add_word(text, (kind, len(text)))
    for kind, cues in _CUES.items():
        for cue in cues:
            for text in (cue, cue.capitalize(), cue.upper()):
                found.add_word(text, (kind, len(text)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(doubled[int(c)]) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0


def valid_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _n_digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind as in ``KINDS`` and then by start.

    Spans of one kind do not overlap; those of different kinds may.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    digits_end = 0

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            found[kind].append((start, end))

    for last, (anchor, size) in anchors.iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at < digits_end:
                continue
            digits_end = _DIGITS.match(text, at).end()
            if at >= done["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
            if at >= done["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 13 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                take("email", start, m.end())
        elif anchor == "phone":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= _n_digits(m[0]) <= 15)
        elif anchor == "login":
            if m := _LOGIN.match(text, at):
                take("login", *m.span(1))
        elif anchor == "access_key":
            if at >= done["secret"] and (m := _ACCESS_KEY.match(text, last + 1)):
                take("secret", at, m.end())
        elif last >= done[anchor]:
            pattern = {"iban": _IBAN, "account": _ACCOUNT, "secret": _SECRET}[anchor]
            if m := pattern.match(text, last + 1):
                valid = valid_iban(m[1]) if anchor == "iban" else anchor == "account" or _n_digits(m[1]) > 0
                take(anchor, *m.span(1), valid)
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def masked(text: str, found: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind, such as ``[EMAIL]``; overlapping spans by the first."""
    out, end = [], 0
    for kind, start, stop in sorted(found, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def _per_text(work: Callable, kind: str, text: Column) -> Column:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        anchors = _anchors()
        for batch in batches:
            yield batch.map(lambda raw: work((raw or b"").decode("utf-8", "replace"), anchors))

    return F.pandas_udf(run, kind)(text.cast("binary"))


def find_spans(text: Column) -> Column:
    """Array of (kind, start, end) for every item of personal data; a null text has none."""
    return _per_text(lambda t, a: [dict(zip(("kind", "start", "end"), s)) for s in spans(t, a)],
                     "array<struct<kind string, start int, end int>>", text)


def mask(text: Column) -> Column:
    """The text with personal data masked; null stays null."""
    return F.when(text.isNotNull(), _per_text(lambda t, a: masked(t, spans(t, a)), "string", text))
