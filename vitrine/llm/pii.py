"""Finding and masking personal data: patterns propose, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import map_texts, sliced

# Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")
BASE_KINDS = KINDS[:4]

# None of these patterns tries a run of characters again from its middle, so the
# time stays in proportion to the text.
_DIGIT = re.compile("[0-9]")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b))[A-Z]{2}")
_WORD_END = re.compile(r"[A-Z0-9](?= |$)")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{6,}+")
# What follows "password:" up to white space or the closing quote; after "is", only with a digit in it.
_PASSWORD = re.compile(r"""(?i)(?:password|passwd|passphrase|pwd)["']?(?:\s{0,3}[:=]\s{0,3}|\ is\ (?=[^\s0-9]{0,64}[0-9]))"""
                       r"""(?:"([^"\n]{4,})"|'([^'\n]{4,})'|([^\s"']\S{2,}[^\s,.;:)"'\]}]))""")

# Characters of an account number by country, without spaces.
IBAN_LENGTH = {code[:2]: int(code[2:]) for code in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 "
    "LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 "
    "QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20").split()}

# The score of a form alone, before its surroundings count; a span needs MIN_SCORE.
MIN_SCORE = 0.5
FORM_SCORE = {"iban": 0.6, "national_id": 0.3, "secret": 0.2}
CONTEXT_GAIN = 0.4
CONTEXT_CHARS = 40
CONTEXT = {
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b"),
    "national_id": re.compile(r"(?i)\b(?:ssn|social security|national id|tax id|insurance number)\b"),
    "secret": re.compile(r"(?i)(?:password|passwd|pwd|secret|token|api[ _-]?key|access[ _-]?key|credential)s?\W{1,4}$"),
}
# A text without any of these, in lower case, has no password, token or key.
SECRET_HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "akia", "asia")
# Key ids that name themselves by how they begin.
_KEY_ID = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}$")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number has the right check digits."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _is_address(text: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in text.split(".")]
    return all(len(part) < 4 and int(part) < 256 for part in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        if host := _MAIL_HOST.match(text, at):
            start = at
            while start > end and _LOCAL_PART.match(text, start - 1, start):
                start -= 1
            if start < at:
                yield start, host.end()
                end = host.end()
        at = text.find("@", max(at + 1, end))


def _spans(text: str, pattern: re.Pattern, valid) -> Iterator[tuple[int, int]]:
    return (m.span() for m in pattern.finditer(text) if valid(m[0]))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers with right check digits, whatever capitals or digits follow them.

    A number ends with a word, at its country's length where that is known.
    """
    done = 0
    for m in _IBAN.finditer(text):
        if m.start() < done:
            continue
        for end in reversed([w.end() for w in _WORD_END.finditer(m[1])]):
            account = m[1][:end].replace(" ", "")
            if len(account) >= 15 and len(account) == IBAN_LENGTH.get(account[:2], len(account)) and mod_97(account):
                done = m.start() + end
                yield m.start(), done
                break


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _in_context(text: str, kind: str, spans: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of a form that is confirmed or that words nearby speak for."""
    for start, end in spans:
        before = text[max(0, start - CONTEXT_CHARS):start]
        score = FORM_SCORE[kind] + CONTEXT_GAIN * bool(CONTEXT[kind].search(before))
        if score >= MIN_SCORE or kind == "secret" and _KEY_ID.match(text[start:end]):
            yield start, end


def _secrets(text: str) -> Iterator[tuple[int, int]]:
    """Passwords as they are given, and keys and tokens beside them."""
    given = [m.span(m.lastindex) for m in _PASSWORD.finditer(text)]
    yield from given
    k = 0
    for start, end in _in_context(text, "secret", _spans(text, _SECRET, lambda m: True)):
        while k < len(given) and given[k][1] <= start:
            k += 1
        if k == len(given) or end <= given[k][0]:
            yield start, end


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all personal data in a text, in order; ends are exclusive.

    Emails, network addresses, payment cards (12 to 19 digits with a right check digit)
    and phone numbers (9 to 15 digits after a plus) count wherever they stand. Account
    numbers need right check digits; identity numbers, passwords, tokens and keys need a
    word before them that says what they are. Tokens and keys have a digit and at least 6
    characters; a password is all that stands after "password:" up to white space or its
    closing quote, from 4 characters on. Spans of one kind never overlap.
    """
    found = {"email": _emails(text)}
    lowered = text.lower()
    if any(hint in lowered for hint in SECRET_HINTS):
        found["secret"] = _secrets(text)
    if _DIGIT.search(text):  # every other kind has one
        found |= _numbers(text)
    order = {kind: k for k, kind in enumerate(KINDS)}
    return sorted(((start, kind, end) for kind, spans in found.items() for start, end in spans),
                  key=lambda s: (s[0], order[s[1]]))


def _numbers(text: str) -> dict[str, Iterator[tuple[int, int]]]:
    """Spans of all kinds that consist of digits mostly."""
    found = {}
    found["phone"] = _spans(text, _PHONE, lambda m: 9 <= len(_digits(m)) <= 15) if "+" in text else ()
    found["ip"] = _spans(text, _IP, _is_address)
    found["card"] = _spans(text, _CARD, lambda m: 12 <= len(d := _digits(m)) <= 19 and luhn(d))
    found["iban"] = _in_context(text, "iban", _accounts(text))
    found["national_id"] = _in_context(text, "national_id", _spans(text, _NATIONAL_ID, lambda m: m[:3] not in ("000", "666")))
    return found


def mask(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def detect_pii(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Personal data of every document: ``spans`` (start, kind, end) in code points, and ``masked`` text.

    The ``carried`` columns (doc_id alone by default) are in ``doc``. NULL and empty texts
    have no spans; repeated rows are each kept.
    """
    def detect(batches):
        for batch in sliced(batches):
            texts = batch.column("text").to_pylist()
            found = [find_spans(text) for text in texts]
            spans = pa.array([[{"start": s, "kind": k, "end": e} for s, k, e in spans] for spans in found],
                             pa.list_(pa.struct({"start": pa.int32(), "kind": pa.string(), "end": pa.int32()})))
            masked = [mask(text, spans) if spans else text for text, spans in zip(texts, found)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), spans, pa.array(masked, pa.string())],
                                             names=["doc", "spans", "masked"])

    return map_texts(docs, detect, "spans array<struct<start:int,kind:string,end:int>>, masked string", carried)


def mask_pii(docs: DataFrame) -> DataFrame:
    """The documents, all their columns kept, with personal data in ``text`` replaced by its kind."""
    return detect_pii(docs, docs.columns).select(
        *[F.col("masked").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def pii_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each common kind, a digest of those, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kinds(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return detect_pii(docs).select("doc.doc_id", *counts, F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
                                   listed(F.col("spans")).alias("spans"))
