"""Parsers that expand an anchor match into the full identifier around it.

Each parser takes the text, the anchor's span, and ``floor``, the offset up to which it has already
consumed the text. It returns None, or the consumed span and whether that is a valid identifier.
Parsers only read the characters near their anchor.
"""

import ipaddress
import re
import string

Expansion = tuple[int, int, bool] | None

_DIGITS = frozenset(string.digits)
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)+"
)
_IPV4 = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")
_IPV6 = re.compile(r"[0-9A-Fa-f:]*(?:[0-9A-Fa-f]|::)(?:(?:\.[0-9]++){3})?")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_ADDRESS_PREFIX = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][a-z]*\.?|[0-9]+[a-z]{2})){1,4}\Z"
)
_MAX_ADDRESS_PREFIX_LENGTH = 80
_URL_CREDENTIALS = re.compile(r"[^\s/?#@:]*+:[^\s/?#@]++(?=@)")

# Text allowed between a keyword and its value, as in `SSN: `, `account no. ` or `"token": "`.
_LABEL = r"(?: ?(?i:number|num|no|nr|id)\b)?[ \t.:#=\"']{0,6}"
_ACCOUNT = re.compile(_LABEL + r"([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,33})(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(_LABEL + r"(\(?[0-9][ ()./0-9-]{5,22}[0-9])(?![0-9])")
_SECRET = re.compile(r"(?:[\"']? ?[:=] ?[\"']?|(?<=[Bb]earer) )([^\s\"',;<>]{6,})")
_DATE_OR_YEARS = re.compile(r"[12][0-9]{3}(?:-[01][0-9]-[0-3][0-9]|[ -][12][0-9]{3})")


def _find_run_start(
    text: str, stop: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    start = stop
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in _DIGITS]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def email(text: str, start: int, stop: int, floor: int) -> Expansion:
    local_start = _find_run_start(text, start, floor, _EMAIL_LOCAL_CHARS)
    domain = local_start < start and _DOMAIN.match(text, stop)
    return (local_start, domain.end(), True) if domain else None


def spelled_email(text: str, start: int, stop: int, floor: int) -> Expansion:
    """Parse an obfuscated email address such as ``name [at] host [dot] org``."""
    local_end = start - (text[start - 1 : start] == " ")
    local_start = _find_run_start(text, local_end, floor, _EMAIL_LOCAL_CHARS)
    domain = local_start < local_end and _OBFUSCATED_DOMAIN.match(text, stop)
    return (local_start, domain.end(), True) if domain else None


def ip(text: str, start: int, stop: int, floor: int) -> Expansion:
    match = _IPV4.match(text, _find_run_start(text, start, floor, _DIGITS))
    return match and (*match.span(), all(map(_OCTET.fullmatch, match[0].split("."))))


def ipv6(text: str, start: int, stop: int, floor: int) -> Expansion:
    """Parse an IPv6 address with 3+ explicit groups; fewer resemble slices and scopes in code."""
    match = _IPV6.match(text, _find_run_start(text, start, floor, _IPV6_CHARS))
    match_start, match_end = match.span()
    if (
        text[match_start - 1 : match_start].isalnum()
        or text[match_end : match_end + 1].isalnum()
    ):
        return match_start, match_end, False
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return match_start, match_end, False
    return match_start, match_end, len(match[0].replace(":", " ").split()) >= 3


def card(text: str, start: int, stop: int, floor: int) -> Expansion:
    match = _DIGIT_GROUPS.match(text, start)
    digits = _extract_digits(match[0])
    return *match.span(), 16 <= len(digits) <= 19 and passes_luhn(digits)


def phone(text: str, start: int, stop: int, floor: int) -> Expansion:
    match = _INTERNATIONAL_PHONE.match(text, start)
    return match and (*match.span(), 8 <= len(_extract_digits(match[0])) <= 15)


def url_login(text: str, start: int, stop: int, floor: int) -> Expansion:
    """Parse the ``user:password`` credentials between a URL's scheme and host."""
    match = _URL_CREDENTIALS.match(text, stop)
    return match and (*match.span(), text[start - 1 : start].isalnum())


def street_address(text: str, start: int, stop: int, floor: int) -> Expansion:
    """Parse a house number and up to four capitalised words before a suffix such as ``Street``."""
    if text[stop : stop + 1].isalnum():
        return None
    match = _ADDRESS_PREFIX.search(
        text, max(floor, start - _MAX_ADDRESS_PREFIX_LENGTH), start
    )
    return match and (match.start(), stop, True)


def iban(text: str, start: int, stop: int, floor: int) -> Expansion:
    """Parse an IBAN from its country code, dropping trailing groups until the checksum is valid."""
    match = _IBAN.match(text, start)
    candidate = match[0] if match else ""
    while len(compact := candidate.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return start, start + len(candidate), True
        candidate = candidate.rpartition(" ")[0]
    return None


def _match_after_keyword(
    pattern: re.Pattern, text: str, start: int, stop: int
) -> re.Match | None:
    inside_word = text[start - 1 : start].isalnum() or text[stop : stop + 1].isalpha()
    return None if inside_word else pattern.match(text, stop)


def account(text: str, start: int, stop: int, floor: int) -> Expansion:
    match = _match_after_keyword(_ACCOUNT, text, start, stop)
    return match and (*match.span(1), not _DATE_OR_YEARS.fullmatch(match[1]))


def local_phone(text: str, start: int, stop: int, floor: int) -> Expansion:
    match = _match_after_keyword(_LOCAL_PHONE, text, start, stop)
    if not match or _DATE_OR_YEARS.fullmatch(match[1]):
        return None
    return *match.span(1), 7 <= len(_extract_digits(match[1])) <= 15


def secret(text: str, start: int, stop: int, floor: int) -> Expansion:
    """Parse an assigned secret, requiring both digits and non-digits to exclude plain words."""
    match = _match_after_keyword(_SECRET, text, start, stop)
    return match and (
        *match.span(1),
        0 < len(_extract_digits(match[1])) < len(match[1]),
    )
