"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, URL schemes, digit pairs and keywords. A small parser
for each PII kind then expands its anchor into a candidate and validates it, so the rest of the text is scanned once.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallymill.llm.tasks import apply_text_udf

# The PII kinds detected by pattern alone, followed by the full list in span output order.
PATTERN_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (
    *PATTERN_PII_KINDS,
    "url_login",
    "local_phone",
    "iban",
    "account",
    "ssn",
    "street_address",
    "secret",
)

SPANS_TYPE = "array<struct<kind string, start long, end long>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each `doc_id` with its PII `spans` as `(kind, start, end)`, in code points with `end` exclusive.

    Spans are sorted in `PII_KINDS` order, then by start. Spans of the same kind never overlap: the leftmost candidate
    consumes its full match, and no part of it is retried if validation fails. A null or empty text has no spans.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        finder = SpanFinder()
        return pa.array(
            [finder.spans(text) for text in texts.to_pylist()], _ARROW_SPANS_TYPE
        )

    return docs.select(
        "doc_id", apply_text_udf(find_spans, SPANS_TYPE, "text").alias("spans")
    )


def masked(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as `[EMAIL]`. Overlapping spans use the first span's kind."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        finder = SpanFinder()
        return pa.array(
            [finder.masked(text) for text in texts.to_pylist()], pa.string()
        )

    return apply_text_udf(mask_batch, "string", text)


class _Parser(NamedTuple):
    """A rule that expands an anchor left over the characters in `reaches_back`, then matches the `form` regex there.

    The span is the named group `value` if the regex defines one, and otherwise the entire match.
    """

    kind: str
    anchors: Iterable[str]
    form: re.Pattern
    is_valid: Callable[[str], bool] = bool
    reaches_back: str = ""


class SpanFinder:
    """Finds PII spans using an Aho-Corasick automaton built from the anchors of all parsers."""

    def __init__(self) -> None:
        parsers_by_anchor = defaultdict(list)
        for parser in _PARSERS:
            for anchor in parser.anchors:
                parsers_by_anchor[anchor].append(parser)
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return `(kind, start, end)` for each PII span in the text."""
        spans = []
        consumed_until = dict.fromkeys(PII_KINDS, 0)
        for last_index, (anchor_length, parsers) in self._automaton.iter(text):
            for kind, _, pattern, is_valid, prefix_chars in parsers:
                start = last_index + 1 - anchor_length
                min_start = consumed_until[kind]
                if start < min_start:
                    continue
                while start > min_start and text[start - 1] in prefix_chars:
                    start -= 1
                if match := pattern.match(text, start):
                    consumed_until[kind] = match.end()
                    group = pattern.groupindex.get("value", 0)
                    if is_valid(match[group]):
                        spans.append((kind, *match.span(group)))
        return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))

    def masked(self, text: str) -> str:
        """Return the text with all detected PII replaced by placeholders."""
        parts, cursor = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""
    digits = _digits(value)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0
    )


def _is_iban(value: str) -> bool:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the value mod 97 must be 1."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, re.split("[ -]", value))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_digits(value)) <= max_digits


def _expand_variants(*parts: Iterable[str]) -> list[str]:
    return ["".join(combination) for combination in product(*parts)]


def _make_keyword_parser(
    kind: str,
    keywords: Iterable[str],
    separator: str,
    value: str,
    is_valid: Callable = bool,
) -> _Parser:
    """Build a parser for a value that follows a keyword in lower, upper, title or sentence case."""
    anchors = sorted(
        {
            variant
            for kw in keywords
            for variant in (kw, kw.upper(), kw.title(), kw.capitalize())
        }
    )
    pattern = rf"(?<![^\W_])(?:{'|'.join(map(re.escape, anchors))}){separator}(?P<value>{value})"
    return _Parser(kind, anchors, re.compile(pattern), is_valid)


_LABEL = r"(?i: (?:number|no\.?|nr\.?|id))?(?: is)?[ .:#=]{1,4}"
_ASSIGNMENT = r"""["']? ?[:=] ?["']?"""
_SCHEMES = (
    "http",
    "https",
    "ftp",
    "sftp",
    "ssh",
    "smtp",
    "postgres",
    "postgresql",
    "mysql",
    "mongodb",
    "redis",
)
_PHONE_KEYWORDS = ("tel", "telephone", "phone", "mobile", "fax")
_STREET_TYPES = "Street|St|Road|Rd|Avenue|Ave|Boulevard|Blvd|Lane|Ln|Drive|Dr|Court|Ct|Place|Square|Way"
_STREET = rf"[0-9]{{1,5}} (?:[A-Z][\w'-]* ){{1,4}}(?:{_STREET_TYPES})\b"

_PARSERS = (
    _Parser(
        "email",
        ["@"],
        re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"),
        reaches_back=string.ascii_letters + string.digits + "._%+-",
    ),
    _Parser(
        "ip",
        _expand_variants(string.digits, ".", string.digits),
        re.compile(r"[0-9]+(?:\.[0-9]+){3}"),
        _is_ip_address,
        reaches_back=string.digits,
    ),
    _Parser(
        "card",
        _expand_variants(string.digits, ("", " ", "-"), string.digits),
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
    ),
    _Parser(
        "phone",
        _expand_variants("+", string.digits),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _make_digit_count_validator(9, 15),
    ),
    _make_keyword_parser(
        "url_login", _expand_variants(_SCHEMES, ["://"]), "", r"[^\s/?#@]++(?=@[\w\[])"
    ),
    _make_keyword_parser(
        "local_phone",
        _PHONE_KEYWORDS,
        _LABEL,
        r"[(0-9][ ().0-9-]+[0-9]",
        _make_digit_count_validator(7, 15),
    ),
    _make_keyword_parser(
        "iban",
        ["iban"],
        _LABEL,
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
    ),
    _make_keyword_parser(
        "account",
        ("account", "acct"),
        _LABEL,
        r"[A-Z]{0,3}[0-9](?:-?[0-9])++\b",
        _make_digit_count_validator(6, 20),
    ),
    _make_keyword_parser(
        "ssn",
        ("ssn", "social security"),
        _LABEL,
        r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}\b",
        _is_social_security_number,
    ),
    _make_keyword_parser("street_address", ("address", "lives at"), _LABEL, _STREET),
    _make_keyword_parser(
        "secret",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        _ASSIGNMENT,
        r"""[^\s"',;]{8,}""",
        lambda value: not value.rstrip(".!?").isalpha(),
    ),
    # AWS access key ID.
    _Parser("secret", ["AKIA"], re.compile(r"\bAKIA[A-Z0-9]{16}\b")),
)
