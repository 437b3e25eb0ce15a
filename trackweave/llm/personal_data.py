"""Detect and redact personal data (PII) by anchor expansion.

One Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords. A small parser
for each kind then expands its anchor into a span and validates it. Parsers never rescan consumed
input, so the running time is linear in the text length regardless of content.
"""

from __future__ import annotations

import ipaddress
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from string import ascii_lowercase, digits

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trackweave.llm.frames import map_texts

# A parser takes the ASCII-lowercased text, its anchor's start and end, and its previous stop
# offset. It returns the span's start (None if there is no match) and its new stop offset.
_ParseResult = tuple[int | None, int]

_DIGITS = frozenset(digits)
_ALPHANUMERIC = frozenset(ascii_lowercase + digits)
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_LOCAL_PART_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_IPV6_CHARS = _DIGITS | set("abcdef:.")
_USER_INFO_CHARS = _ALPHANUMERIC | set("._~%!$&'()*+,;=:-")
_SECRET_CHARS = _ALPHANUMERIC | set("_+/=.~!@#$%^&*-")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}


def _scan_forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: frozenset[str], min_pos: int) -> int:
    while pos > min_pos and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str,
    pos: int,
    allowed: frozenset[str],
    separators: str,
    most: int | None = None,
) -> tuple[list[str], int]:
    """Return groups of allowed characters delimited by single separators, and their end offset."""
    groups, end = [], pos
    while len(groups) != most and (stop := _scan_forward(text, pos, allowed)) > pos:
        groups.append(text[pos:stop])
        end, pos = stop, stop + 1
        if stop == len(text) or text[stop] not in separators:
            break
    return groups, end


def _parse_email(text: str, start: int, end: int, min_pos: int) -> _ParseResult:
    span_start = _scan_backward(text, start, _LOCAL_PART_CHARS, min_pos)
    labels, stop = _scan_groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    return (span_start, stop) if span_start < start and len(labels) > 1 else (None, end)


def _parse_ipv4(text: str, start: int, end: int, min_pos: int) -> _ParseResult:
    octets, stop = _scan_groups(text, start, _DIGITS, ".", most=4)
    valid = len(octets) == 4 and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets
    )
    return start if valid else None, stop


def _parse_card(text: str, start: int, end: int, min_pos: int) -> _ParseResult:
    groups, stop = _scan_groups(text, start, _DIGITS, " -")
    number = "".join(groups)
    return start if 16 <= len(number) <= 19 and _passes_luhn(number) else None, stop


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _parse_phone(text: str, start: int, end: int, min_pos: int) -> _ParseResult:
    valid, stop = _read_phone_number(text, start + 1)
    return start if valid else None, stop


def _parse_ipv6(text: str, start: int, end: int, min_pos: int) -> _ParseResult:
    span_start = _scan_backward(text, start, _ALPHANUMERIC, min_pos)
    stop = _scan_forward(text, start, _IPV6_CHARS)
    address = text[span_start:stop].rstrip(".")
    # Shorter forms, such as a::b, are far more likely to be source code.
    if sum(map(bool, address.split(":"))) < 3 or text[stop : stop + 1] in _ALPHANUMERIC:
        return None, stop
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return None, stop
    return span_start, span_start + len(address)


def _parse_url_credentials(
    text: str, start: int, end: int, min_pos: int
) -> _ParseResult:
    stop = _scan_forward(text, end, _USER_INFO_CHARS)
    return (end, stop) if stop > end and text.startswith("@", stop) else (None, end)


def _make_keyword_parser(
    read_value: Callable[[str, int], tuple[bool, int]], signs: str = ""
) -> Callable:
    """Build a parser for the value after a keyword, separated by one of ``signs`` if given."""

    def parse(text: str, start: int, end: int, min_pos: int) -> _ParseResult:
        value_start = _scan_forward(text, end, _KEYWORD_SEPARATORS)
        is_whole_word = (
            text[start - 1 : start] not in _ALPHANUMERIC and value_start > end
        )
        if not is_whole_word or signs and set(signs).isdisjoint(text[end:value_start]):
            return None, end
        valid, stop = read_value(text, value_start)
        return value_start if valid else None, stop

    return parse


def _read_phone_number(text: str, pos: int) -> tuple[bool, int]:
    number = text[pos : _scan_forward(text, pos, _PHONE_CHARS)].rstrip(" ().-")
    return 8 <= sum(map(str.isdigit, number)) <= 15, pos + len(number)


def _read_iban(text: str, pos: int) -> tuple[bool, int]:
    """Read the longest sequence of groups with a valid checksum, as ordinary words may follow."""
    groups, _ = _scan_groups(text, pos, _ALPHANUMERIC, " ", most=9)
    for n in range(len(groups), 0, -1):
        iban = "".join(groups[:n])
        valid_groups = (
            n == 1
            or {len(g) for g in groups[: n - 1]} == {4}
            and len(groups[n - 1]) <= 4
        )
        if (
            valid_groups
            and 15 <= len(iban) <= 34
            and iban[:2].isalpha()
            and iban[2:4].isdigit()
        ):
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return True, pos + len(iban) + n - 1
    return False, pos


def _read_social_security_number(text: str, pos: int) -> tuple[bool, int]:
    groups, stop = _scan_groups(text, pos, _DIGITS, " -", most=3)
    number = "".join(groups)
    if list(map(len, groups)) not in ([9], [3, 2, 4]):
        return False, stop
    area = int(number[:3])
    group = int(number[3:5])
    serial = int(number[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0, stop


def _read_account_number(text: str, pos: int) -> tuple[bool, int]:
    groups, stop = _scan_groups(text, pos, _DIGITS, " -")
    return 6 <= sum(map(len, groups)) <= 20, stop


def _read_secret(text: str, pos: int) -> tuple[bool, int]:
    value = text[pos : _scan_forward(text, pos, _SECRET_CHARS)].rstrip(".")
    return len(value) >= 8 and not _DIGITS.isdisjoint(value), pos + len(value)


# Each kind's anchors and parser, in the order in which spans are reported.
_PARSERS = {
    "email": (["@"], _parse_email),
    "ip": (digits, _parse_ipv4),
    "card": (digits, _parse_card),
    "phone": ([f"+{digit}" for digit in digits], _parse_phone),
    "local_phone": (
        ["tel", "telephone", "phone", "mobile", "fax"],
        _make_keyword_parser(_read_phone_number),
    ),
    "ipv6": ([":"], _parse_ipv6),
    "login": (["://"], _parse_url_credentials),
    "iban": (["iban"], _make_keyword_parser(_read_iban)),
    "ssn": (
        ["ssn", "social security number"],
        _make_keyword_parser(_read_social_security_number),
    ),
    "account": (
        ["account number", "account no", "acct"],
        _make_keyword_parser(_read_account_number),
    ),
    "secret": (
        ["password", "passwd", "secret", "token", "api_key", "apikey", "access_key"],
        _make_keyword_parser(_read_secret, signs=":="),
    ),
}
KINDS = tuple(_PARSERS)


def find_personal_data(
    docs: DataFrame,
    kinds: Collection[str] = KINDS,
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return PII ``spans`` per row: ``kind``, ``start`` and exclusive ``end`` character offsets.

    Spans are sorted in ``KINDS`` order, then by start. Matches of one kind are leftmost and
    non-overlapping, while different kinds may overlap. An invalid candidate is not searched for a
    shorter match. A null or empty text has no spans. Duplicate rows get the same result.
    """
    finder = _make_span_finder(kinds)
    schema = {"spans": "array<struct<kind:string,start:long,end:long>>"}
    return map_texts(
        docs,
        lambda texts: [pa.array(finder(texts), pa.list_(pa.struct(_SPAN_FIELDS)))],
        schema,
        text,
        carry,
    )


def redact(
    docs: DataFrame,
    kinds: Collection[str] = KINDS,
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's text as ``redacted``, replacing PII spans with tags such as ``[EMAIL]``.

    Overlapping spans merge under the tag of the earliest, then longest. Null text becomes empty.
    """
    finder = _make_span_finder(kinds)

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(map(_mask_spans, texts.to_pylist(), finder(texts)), pa.string())
        ]

    return map_texts(docs, redact_batch, {"redacted": "string"}, text, carry)


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _make_span_finder(
    kinds: Collection[str],
) -> Callable[[pa.Array], list[list[tuple]]]:
    """Build a function that returns the PII spans of each text in a batch."""
    if not kinds or not set(kinds) <= set(KINDS):
        raise ValueError(f"kinds must be some of {', '.join(KINDS)}")
    kinds, kinds_by_anchor = [kind for kind in KINDS if kind in kinds], defaultdict(
        list
    )
    for kind in kinds:
        for anchor in _PARSERS[kind][0]:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, anchor_kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), anchor_kinds))
    automaton.make_automaton()

    def find_spans(text: str) -> list[tuple]:
        spans, cursors = [], dict.fromkeys(kinds, 0)
        for pos, (anchor_len, anchor_kinds) in automaton.iter(text):
            for kind in anchor_kinds:
                if (start := pos + 1 - anchor_len) >= cursors[kind]:
                    span_start, cursors[kind] = _PARSERS[kind][1](
                        text, start, pos + 1, cursors[kind]
                    )
                    if span_start is not None:
                        spans.append((kind, span_start, cursors[kind]))
        return sorted(spans, key=lambda span: kinds.index(span[0]))

    return lambda texts: [
        find_spans(text) for text in pc.ascii_lower(texts).to_pylist()
    ]
