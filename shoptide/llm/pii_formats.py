"""Detect fixed-format PII in time linear in the text length."""

import re
from collections.abc import Callable, Iterator

_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_RE = re.compile(_EMAIL_PATTERN)
# The lookbehinds don't affect results. They avoid retrying a long non-matching run at every character.
_EMAIL_AT_BOUNDARY_RE = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN}")
_IP_RE = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    while match := _EMAIL_RE.match(text, end) or _EMAIL_AT_BOUNDARY_RE.search(
        text, end
    ):
        yield match
        end = match.end()


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Validate the digit count and the Luhn checksum."""
    digits = _extract_digits(value)[::-1]
    checksum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


_RECOGNISERS: dict[
    str, tuple[Callable[[str], Iterator[re.Match]], Callable[[str], bool]]
] = {
    "email": (_find_emails, lambda value: True),
    "ip": (_IP_RE.finditer, _is_ip),
    "card": (_CARD_RE.finditer, _is_card),
    "phone": (_PHONE_RE.finditer, lambda value: 9 <= len(_extract_digits(value)) <= 15),
}
FORMATS = tuple(_RECOGNISERS)


def find_pii_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each kind's leftmost non-overlapping matches that pass validation."""
    for kind, (find_matches, is_valid) in _RECOGNISERS.items():
        yield from (
            (kind, *match.span()) for match in find_matches(text) if is_valid(match[0])
        )
