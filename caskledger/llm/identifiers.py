"""Detect direct identifiers (PII) in text: e-mail and IP addresses, card and phone numbers."""

import re
from collections.abc import Iterator

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# The optional suffix lets a pattern consume the leading characters even if no identifier follows.
# This finds the same matches as retrying from every character, but in linear time.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


def find_identifiers(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, normalised value) per identifier, ordered by kind, then position.

    Matches of the same kind never overlap. A match that fails validation is discarded entirely.
    """
    detectors = [("email", _EMAIL_PATTERN, _normalise_email)] if "@" in text else []
    if _DIGIT_PATTERN.search(text):
        detectors += [
            ("ip", _IP_PATTERN, _normalise_ip),
            ("card", _CARD_PATTERN, _normalise_card),
            ("phone", _PHONE_PATTERN, _normalise_phone),
        ]
    for kind, pattern, normalise in detectors:
        for match in pattern.finditer(text):
            if value := normalise(match[0]):
                yield kind, match.start(), match.end(), value


def _normalise_email(match: str) -> str | None:
    return match.lower() if "@" in match else None


def _normalise_ip(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return ".".join(octets) if is_valid else None


def _normalise_card(match: str) -> str | None:
    digits = _DIGIT_PATTERN.findall(match)
    if not 16 <= len(digits) <= 19:
        return None
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    luhn_sum = sum(map(int, digits[::-2])) + sum(doubled)
    return "".join(digits) if luhn_sum % 10 == 0 else None


def _normalise_phone(match: str) -> str | None:
    digits = _DIGIT_PATTERN.findall(match)
    return "".join(digits) if 8 <= len(digits) <= 15 else None
