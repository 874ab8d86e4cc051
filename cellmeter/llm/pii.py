"""Detect and redact personally identifiable information (PII), including obfuscated forms.

Detection runs twice: on the original text, and after a chain of transducers has normalized
homoglyphs, spelled-out digits and at/dot obfuscation. Each transducer records its edits, so spans
found in the normalized text can be mapped back to offsets in the original.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cellmeter.llm.frames import sanitized_text

PII_TYPES = ("email", "ip", "card", "phone")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)
_EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind prevents the search from restarting inside a long run of digits.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_WORD_PATTERN = rf"(?:{'|'.join(_DIGIT_WORDS)})\b"
# Maps Cyrillic and Greek letters, dashes and periods to the ASCII characters they resemble.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТХаеорсухѕіј", "ABEKMHOPCTXaeopcyxsij")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορ", "ABEZHIKMNOPTYXaivop")),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("·。", "."),
}
_SYMBOLS_BY_NAME = {"at": "@", "dot": ".", "dash": "-", "plus": "+"}
_BRACKETED_DOT_PATTERN = r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?"
_OBFUSCATED_SYMBOL_PATTERN = re.compile(
    r" ?[\[({<] ?(?:at|dot|dash|[@.]) ?[\])}>] ?" r"| (?:dot|dash|@) (?=[a-z0-9])"
    # A bare "at" is a common word, so match it only before a domain with an obfuscated dot.
    rf"| at (?=[a-z0-9.-]++(?: dot |{_BRACKETED_DOT_PATTERN})[a-z])"
    r"|\bplus ?(?=[0-9])",
    re.IGNORECASE | re.ASCII,
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


class _Edit(NamedTuple):
    """A span of a transducer's output and the input span it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


def find_pii(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from :func:`find_spans` for each row, without a shuffle.

    Null or empty text has no spans, and duplicate rows are preserved. Runtime is linear in the
    text length.
    """

    def find_batch_spans(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(text.as_py()) for text in texts], _SPANS_TYPE)

    spans_col = F.arrow_udf(find_batch_spans, from_arrow_type(_SPANS_TYPE))(
        sanitized_text()
    )
    return docs.select("doc_id", spans_col.alias("spans"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Null text stays null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array([_redact(text.as_py()) for text in texts], pa.string())

    redacted_col = F.arrow_udf(redact_batch, "string")(sanitized_text())
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted_col))


def find_spans(text: str) -> list[Span]:
    """Return PII spans as half-open code point ranges of ``text``, sorted by start and kind.

    Detects emails, IPv4 addresses, card numbers of 12 to 19 digits that pass the Luhn check, and
    phone numbers with a plus sign and 9 to 15 digits. A match in the normalized text is added as a
    ``disguised`` span unless a plain span of the same kind already contains it.
    """
    spans = list(_detect(text))
    normalized, edit_history = text, []
    for pattern, rewrite in _TRANSDUCERS:
        normalized, edits = _transduce(normalized, pattern, rewrite)
        edit_history.append(edits)
    if normalized != text:
        plain_spans = sorted(spans)
        for kind, start, end, _ in _detect(normalized):
            for edits in reversed(edit_history):
                start = _get_source_span(start, edits)[0]
                end = _get_source_span(end - 1, edits)[1]
            idx = bisect_right(plain_spans, (kind, start), key=lambda span: span[:2])
            if not (
                idx
                and plain_spans[idx - 1].kind == kind
                and plain_spans[idx - 1].end >= end
            ):
                spans.append(Span(kind, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def _redact(text: str) -> str:
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect(text: str) -> Iterator[Span]:
    yield from _find_emails(text)
    for kind, pattern, is_valid in _NUMERIC_DETECTORS:
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield leftmost email matches, scanning from each ``@`` to stay fast on very long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = [int(digit) for digit in reversed(candidate) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 9 <= sum(map(str.isdigit, candidate)) <= 15


def _transduce(
    text: str, pattern: re.Pattern, rewrite: Callable[[str], str]
) -> tuple[str, list[_Edit]]:
    edits: list[_Edit] = []

    def replace(match: re.Match) -> str:
        replacement = rewrite(match[0])
        # Replacing one character with another shifts no offsets, so it needs no edit record.
        if len(replacement) != 1 or len(match[0]) != 1:
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(_Edit(start, start + len(replacement), *match.span()))
        return replacement

    return pattern.sub(replace, text), edits


def _get_source_span(position: int, edits: list[_Edit]) -> tuple[int, int]:
    """Map a character position in a transducer's output back to its input span."""
    idx = bisect_right(edits, position, key=attrgetter("start"))
    edit = edits[idx - 1] if idx else _Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = position - edit.end + edit.source_end
    return source_position, source_position + 1


def _normalize_character(character: str) -> str:
    """Convert full-width, styled and homoglyph characters to ASCII, and drop invisible ones."""
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


def _normalize_digit(spelled: str) -> str:
    word = spelled.rstrip(" -").lower()
    return str(_DIGIT_WORDS.index(word)) if word in _DIGIT_WORDS else spelled


def _normalize_symbol(disguise: str) -> str:
    name = disguise.strip(" []{}()<>").lower()
    return _SYMBOLS_BY_NAME.get(name, name)


_NUMERIC_DETECTORS = (
    ("ip", _IP_PATTERN, _is_ip),
    ("card", _CARD_PATTERN, _is_card),
    ("phone", _PHONE_PATTERN, _is_phone),
)
_TRANSDUCERS = (
    # Match everything except ASCII, accented Latin letters and common Chinese characters.
    (re.compile(r"[^\x00-\x7f\xc0-\xff\u4e00-\u9fff]"), _normalize_character),
    (
        re.compile(
            rf"\b{_DIGIT_WORD_PATTERN}(?:[ -](?={_DIGIT_WORD_PATTERN}))?", re.IGNORECASE
        ),
        _normalize_digit,
    ),
    (_OBFUSCATED_SYMBOL_PATTERN, _normalize_symbol),
)
