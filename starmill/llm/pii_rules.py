"""High-precision PII detection using regex patterns and validity checks. All scans run in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")

LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind is only an optimization: it avoids retrying the match from inside a run of digits.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII match. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind, then start."""
    rules = [
        ("ip", IP, is_ip_address),
        ("card", CARD, is_card_number),
        ("phone", PHONE, is_phone_number),
    ]
    return [
        *_find_emails(text),
        *(
            Span(kind, *match.span())
            for kind, pattern, is_valid in rules
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ),
    ]


def is_ip_address(value: str) -> bool:
    """Return whether the value has four octets, each at most 255."""
    octets = [octet.lstrip("0") for octet in NOT_DIGIT.split(value)]
    return len(octets) == 4 and all(
        len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets
    )


def is_card_number(value: str) -> bool:
    """Return whether the value has 16 to 19 digits that pass the Luhn check."""
    digits = extract_digits(value)
    return 16 <= len(digits) <= 19 and luhn_checksum(digits) == 0


def is_phone_number(value: str) -> bool:
    """Return whether the value has 8 to 15 digits."""
    return 8 <= len(extract_digits(value)) <= 15


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in the value."""
    return NOT_DIGIT.sub("", value)


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid number."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from the domain, since a single regex would retry the local part at every offset."""
    min_start = 0
    for domain in AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else start + 1
