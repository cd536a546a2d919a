"""Personal data in free text: e-mail and IP addresses, payment cards, phones,
bank accounts and social security numbers.

Patterns propose spans, checksums confirm them (Luhn for cards, mod 97 for
bank accounts) and words nearby raise or lower a score. Matches of the four
base patterns that pass their check are always reported. Numbers that a base
pattern swallowed together with a neighbour, and the other kinds, are reported
when their score reaches ``MIN_SCORE``.

A NULL or empty text holds nothing. Every pattern takes time in proportion to
the text, however long its runs of one character are.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.spans import Span, mask_spans, spans_column

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
MIN_SCORE = 0.6
CONTEXT_CHARS = 48

CONTEXT = {
    "card": re.compile(r"card|visa|mastercard|amex|credit|debit|payment|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|tel|mobile|call|fax|whatsapp", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
    "ssn": re.compile(r"ssn|social security", re.I),
}
AGAINST = re.compile(r"order|invoice|serial|isbn|tracking|part no|version", re.I)

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Every IP address, card and phone number lies inside one such run.
NUMBER_RUN = re.compile(r"[+0-9][+0-9 ().-]{6,}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}(?![0-9])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DIGITS = re.compile(r"[0-9]+")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _score(kind: str, text: str, start: int, end: int, prior: float) -> float:
    near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
    if kind in CONTEXT and CONTEXT[kind].search(near):
        prior += 0.25
    if AGAINST.search(near):
        prior -= 0.15
    return round(min(1.0, max(0.0, prior)), 2)


def _emails(text: str) -> list[tuple[int, int]]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done))
        at = text.find("@", max(at + 1, done))
    return found


def _cards_within(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Cards among the digit groups of a run that as a whole is not one."""
    groups = [m.span() for m in DIGITS.finditer(text, start, end)]
    found, i = [], 0
    while i < len(groups):
        digits, last = "", None
        for j in range(i, min(len(groups), i + 5)):
            digits += text[groups[j][0]:groups[j][1]]
            if len(digits) > 19:
                break
            if len(digits) >= 13 and digits[0] in "23456" and luhn(digits):
                last = j
        if last is None:
            i += 1
        else:
            found.append((groups[i][0], groups[last][1]))
            i = last + 1
    return found


def _phone_within(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The longest start of a too long number that is a phone number by its groups."""
    count, best = 0, None
    for m in DIGITS.finditer(text, start, end):
        count += m.end() - m.start()
        if count > 15:
            break
        if count >= 9:
            best = (start, m.end())
    return best


def _numbers(text: str) -> list[Span]:
    found: list[Span] = []
    for run in NUMBER_RUN.finditer(text):
        lo, hi = run.span()
        for m in IP.finditer(text, lo, hi):
            parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                found.append(("ip", *m.span(), True, _score("ip", text, *m.span(), 0.7)))
        for m in CARD.finditer(text, lo, hi):
            digits = m[0].replace(" ", "").replace("-", "")
            if len(digits) < 13:
                continue
            if len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span(), True, _score("card", text, *m.span(), 0.75)))
            else:
                found += [("card", s, e, False, _score("card", text, s, e, 0.7))
                          for s, e in _cards_within(text, *m.span())]
        for m in PHONE.finditer(text, lo, hi):
            count = sum(c.isdigit() for c in m[0])
            if 9 <= count <= 15:
                found.append(("phone", *m.span(), True, _score("phone", text, *m.span(), 0.7)))
            elif count > 15 and (part := _phone_within(text, *m.span())):
                found.append(("phone", *part, False, _score("phone", text, *part, 0.65)))
        for m in SSN.finditer(text, lo, hi):
            found.append(("ssn", *m.span(), False, _score("ssn", text, *m.span(), 0.4)))
    return found


def _accounts(text: str) -> list[Span]:
    found: list[Span] = []
    for m in IBAN.finditer(text):
        if m.start() and text[m.start() - 1].isalnum():
            continue
        # Upper-case words may follow: take the longest reading whose checksum is right.
        ends = [m.end(), *(m.start() + i for i, c in reversed(list(enumerate(m[0]))) if c == " ")]
        for end in ends:
            account = text[m.start():end].replace(" ", "")
            if len(account) >= 15 and not text[end:end + 1].isalnum() and mod97(account):
                found.append(("iban", m.start(), end, False, _score("iban", text, m.start(), end, 0.65)))
                break
    return found


def find_in_text(text: str) -> list[Span]:
    """All spans of one text, ordered by kind as in ``KINDS``, then by start."""
    found: list[Span] = [("email", s, e, True, 0.9) for s, e in _emails(text)]
    found += _numbers(text)
    if "(" in text:
        taken = [s[1:3] for s in found if s[0] == "phone"]
        found += [("phone", *m.span(), False, _score("phone", text, *m.span(), 0.4))
                  for m in LOCAL_PHONE.finditer(text)
                  if not any(a < m.end() and m.start() < b for a, b in taken)]
    found += _accounts(text)
    kept = [s for s in found if s[3] or s[4] >= MIN_SCORE]
    return sorted(kept, key=lambda s: (KINDS.index(s[0]), s[1]))


def private_spans(text: Column) -> Column:
    """The personal data of each text as a column of spans."""
    return spans_column(text, find_in_text)


def mask_private(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, e.g. ``<EMAIL>``.

    All other columns stay as they are, and NULL texts stay NULL.
    """
    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else mask_spans(t, find_in_text(t)) for t in texts.to_pylist()],
                        pa.string())

    return docs.withColumn(text, masked(F.col(text)))
