"""Finding personal data in texts.

Regular expressions propose spans, checksums (Luhn for payment cards, mod 97
for bank accounts) confirm them, and words close by raise or lower a span's
score. E-mail and IP addresses, cards and international phone numbers are
reported whenever they are well formed; bank accounts, national ids and local
phone numbers only when their score reaches :data:`ACCEPT`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from clickflow.llm.scan import Span, find_spans

WELL_FORMED = ("email", "ip", "card", "phone")
BY_SCORE = ("iban", "national_id", "local_phone")
KINDS = WELL_FORMED + BY_SCORE

ACCEPT = 0.5
CONTEXT_CHARS = 48

# Score of a span on its own, and the words nearby that add 0.3 to it.
PRIOR = {"email": 0.7, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.6, "national_id": 0.3, "local_phone": 0.3}
CONTEXT = {
    "email": "mail|contact|write",
    "ip": r"\bip\b|address|host|server|login",
    "card": "card|visa|master|credit|payment|karte|carte|tarjeta",
    "phone": r"phone|call|\btel|mobile|fax|telefon|téléphone|teléfono",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "national_id": r"\bssn\b|social security|national id|tax id",
    "local_phone": r"phone|call|\btel|mobile|fax|telefon|téléphone|teléfono",
}
# Words that mark an example, which take 0.3 off.
UNLIKELY = r"version|example|invoice|order no|isbn|serial"

# Length of a bank account number by its country, for every country of the IBAN registry.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27,
    "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28,
    "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23,
    "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21,
    "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22,
    "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25,
    "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}

# Possessive repeats and look-behinds keep each search linear in the text, however long a run of digits is.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=[ A-Z0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ -])[0-9]{3,4}[ -][0-9]{3,4}(?![0-9-])")
_CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, words in CONTEXT.items()}
_UNLIKELY = re.compile(UNLIKELY, re.IGNORECASE)


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    double = str.maketrans("0123456789", "0246813579")
    return sum(map(int, digits[-1::-2] + digits[-2::-2].translate(double))) % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: from each at sign, back over the name and on over the domain."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at)
        if start < at and domain:
            yield start, domain.end()
        free = domain.end() if start < at and domain else at + 1
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    for m in _IBAN.finditer(text):
        length, end, account = IBAN_LENGTHS.get(m[0][:2], 0), m.start(), ""
        while len(account) < length and end < len(text) and re.match("[ A-Z0-9]", text[end]):
            account += text[end].strip()
            end += 1
        if length and len(account) == length and not text[end : end + 1].isalnum() and mod97(account):
            yield m.start(), end


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    numbers = []
    yield from (("email", *span) for span in emails(text))
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            numbers.append(("card", *m.span()))
    numbers += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    numbers += [("iban", *span) for span in _ibans(text)]
    yield from numbers
    yield from (("national_id", *m.span()) for m in _NATIONAL_ID.finditer(text))
    # A local number inside one of the longer numbers is part of it.
    numbers.sort(key=lambda n: n[1])
    at = reach = 0
    for m in _LOCAL_PHONE.finditer(text):
        while at < len(numbers) and numbers[at][1] < m.end():
            reach = max(reach, numbers[at][2])
            at += 1
        if reach <= m.start():
            yield "local_phone", *m.span()


def personal_data_in(text: str) -> list[Span]:
    """Every span of ``text``, by start and then in the order of :data:`KINDS`."""
    spans = []
    for kind, start, end in _proposed(text):
        around = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        score = PRIOR[kind] + 0.3 * bool(_CONTEXT[kind].search(around)) - 0.3 * bool(_UNLIKELY.search(around))
        if kind in WELL_FORMED or score >= ACCEPT:
            spans.append((kind, start, end, round(score, 2)))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end, score) of every row; see :func:`clickflow.llm.scan.find_spans`."""
    return find_spans(documents, personal_data_in, id_col, text_col)
