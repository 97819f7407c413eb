"""Anchor patterns for PII detection, and the matchers that expand each anchor to a full span.

A matcher takes the text, the anchor's start and end, and `floor`, the offset already scanned for
its PII kind. It returns the start and end of the scanned span and whether it is a valid match.
Matchers never restart inside a span they have scanned, so runtime is linear in the text length.

In an anchor, 9 matches any digit. Numbers are therefore prefiltered by format, and the many that
cannot be PII never reach a matcher.
"""

import ipaddress
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import product
from string import ascii_lowercase, digits

import ahocorasick

_ALNUM = ascii_lowercase + digits
_DIGIT_MASK_TABLE = bytes.maketrans(digits.encode(), b"9" * 10)

# These kinds are always reported. Others are suppressed when an earlier span covers them.
BASE_KINDS = ("email", "ip", "card", "phone")

# Common number formats, with 9 as the digit placeholder.
CARD_FORMATS = ("9999 9999 9999 9999", "9999-9999-9999-9999", "9999 999999 99999")
CARD_FORMATS += tuple("9" * length for length in range(14, 20))
PHONE_FORMATS = ("(999) 999-9999", "999-999-9999", "999.999.9999")
SSN_FORMATS = ("999-99-9999",)
# All separator combinations for the first six digits of a card number.
_CARD_PREFIX_PATTERNS = [
    "9" + "".join(rest) for rest in product(("9", " 9", "-9"), repeat=5)
]

# Keywords that precede an account number or a secret, and prefixes of well-known access keys.
ACCOUNT_KEYWORDS = ("account", "acct", "passport", "routing", "ssn")
SECRET_KEYWORDS = ("api_key", "apikey", "passwd", "password", "secret", "token")
KEY_PREFIXES = ("akia", "ghp_", "sk_live_", "xoxb-")
STREET_TYPES = ("avenue", "boulevard", "drive", "lane", "road", "street")
# Stopwords that rule out false positives such as "2 on the road".
_STREET_NAME_STOPWORDS = ("a", "in", "of", "on", "the", "this", "to")

MatchResult = tuple[int, int, bool]


def _scan_right(text: str, pos: int, allowed: str) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_left(text: str, pos: int, floor: int, allowed: str) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed: str, separators: str, max_groups: int | None = None
) -> tuple[list[str], int]:
    """Scan from `pos` for groups of `allowed` characters delimited by a single separator.

    Returns the groups and the end offset of the last one.
    """
    groups, end = [], pos
    while (
        len(groups) != max_groups
        and (group_end := _scan_right(text, pos, allowed)) > pos
    ):
        groups.append(text[pos:group_end])
        end, pos = group_end, group_end + 1
        if group_end == len(text) or text[group_end] not in separators:
            break
    return groups, end


def _mask_digits(text: str) -> str:
    return text.encode().translate(_DIGIT_MASK_TABLE).decode()


def _digit_count(text: str) -> int:
    return sum(map(text.count, digits))


def _match_email(text: str, start: int, end: int, floor: int) -> MatchResult:
    left = _scan_left(text, start, floor, _ALNUM + "._%+-")
    labels, right = _scan_groups(text, end, _ALNUM + "-", ".")
    return (
        (left, right, True) if left < start and len(labels) > 1 else (start, end, False)
    )


def _match_ipv4(text: str, start: int, end: int, floor: int) -> MatchResult:
    left = _scan_left(text, start, floor, digits)
    octets, right = _scan_groups(text, left, digits, ".", 4)
    return (
        left,
        right,
        len(octets) == 4
        and all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def _match_formats(
    layouts: Sequence[str], text: str, start: int, end: int, floor: int
) -> MatchResult:
    masked = _mask_digits(text[start : start + 20])
    inside_number = start > 0 and _mask_digits(text[start - 1 : start + 1]) == "99"
    for layout in () if inside_number else layouts:
        if masked.startswith(layout) and not masked.startswith("9", len(layout)):
            return start, start + len(layout), True
    return start, _scan_right(text, start, digits), False


def _match_card(text: str, start: int, end: int, floor: int) -> MatchResult:
    groups, right = _scan_groups(text, start, digits, " -")
    number = "".join(groups)
    weighted_digits = (
        int(digit) << index % 2 for index, digit in enumerate(reversed(number))
    )
    luhn_terms = (value // 10 + value % 10 for value in weighted_digits)
    return start, right, 14 <= len(number) <= 19 and sum(luhn_terms) % 10 == 0


def _match_adjacent_card(text: str, start: int, end: int, floor: int) -> MatchResult:
    """Match a card number next to another number, such as its expiry date.

    `_match_card` would parse the two as a single number.
    """
    _, right, matches_format = _match_formats(CARD_FORMATS, text, start, end, floor)
    # Require a card issuer's leading digit to avoid matching lists of years.
    if (
        matches_format
        and text[start] in "3456"
        and _match_card(text[start:right], 0, 1, 0)[2]
    ):
        return start, right, True
    return start, _scan_right(text, start, digits), False


def _match_phone(text: str, start: int, end: int, floor: int) -> MatchResult:
    right = _scan_left(text, _scan_right(text, end, digits + " ().-"), end, " ().-")
    return start, right, 10 <= _digit_count(text[start:right]) <= 15


def _match_adjacent_phone(text: str, start: int, end: int, floor: int) -> MatchResult:
    """Match a phone number followed by another number, ending after its tenth digit's group."""
    right = _scan_right(text, end, digits)
    limit = _match_phone(text, start, end, floor)[1]
    while (num_digits := _digit_count(text[start:right])) < 10 and right < limit:
        right = _scan_right(text, _scan_right(text, right, " ().-"), digits)
    return start, right, 10 <= num_digits <= 15


def _match_local_phone(text: str, start: int, end: int, floor: int) -> MatchResult:
    left = _scan_right(text, end, " ")
    right = _match_phone(text, left, left, floor)[1]
    return left, right, 7 <= _digit_count(text[left:right]) <= 15


def _match_ipv6(text: str, start: int, end: int, floor: int) -> MatchResult:
    left = _scan_left(text, start, floor, _ALNUM)
    right = _scan_right(text, end, _ALNUM + ":")
    try:
        ipaddress.IPv6Address(text[left:right])
    except ValueError:
        return left, right, False
    return left, right, _digit_count(text[left:right]) >= 3


def _match_url_credentials(text: str, start: int, end: int, floor: int) -> MatchResult:
    parts, right = _scan_groups(text, end, _ALNUM + "._~%!$&*+=-", ":", 2)
    return end, right, len(parts) == 2 and text.startswith("@", right)


def _match_iban(text: str, start: int, end: int, floor: int) -> MatchResult:
    left = _scan_left(text, start, floor, _ALNUM)
    has_country_code = start - left == 1 and text[left] in ascii_lowercase
    groups = (
        _scan_groups(text[left : left + 43], 0, _ALNUM, " ")[0]
        if has_country_code
        else []
    )
    for num_groups in range(len(groups), 0, -1):
        iban, valid_grouping = "".join(groups[:num_groups]), set(
            map(len, groups[: num_groups - 1])
        ) <= {4}
        if (
            valid_grouping
            and 15 <= len(iban) <= 34
            and iban[2:4].isdigit()
            and _digit_count(iban) >= 8
        ):
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return left, left + len(iban) + num_groups - 1, True
    return start, _scan_right(text, start, _ALNUM), False


def _match_account_number(text: str, start: int, end: int, floor: int) -> MatchResult:
    label = next(
        (label for label in (" number", " no") if text.startswith(label, end)), ""
    )
    left = _scan_right(text, end + len(label), " .:#")
    groups, right = _scan_groups(text, left, digits, " -")
    return left, right, 8 <= sum(map(len, groups)) <= 20


def _match_secret(text: str, start: int, end: int, floor: int) -> MatchResult:
    separator_pos = _scan_right(text, end, " \"'")
    if not text.startswith(("=", ":"), separator_pos):
        return start, end, False
    left = _scan_right(text, separator_pos + 1, " \"'")
    right = _scan_right(text, left, _ALNUM + "_+/=-")
    return left, right, right - left >= 8 and _digit_count(text[left:right]) > 0


def _match_access_key(text: str, start: int, end: int, floor: int) -> MatchResult:
    right = _scan_right(text, end, _ALNUM + "-")
    valid_length = right - end == 16 if text[end - 1].isalpha() else right - end >= 16
    return start, right, valid_length and not text[start - 1 : start].isalnum()


def _match_credential(
    allowed: str, text: str, start: int, end: int, floor: int
) -> MatchResult:
    right = _scan_right(text, end, _ALNUM + allowed)
    return end, right, right - end >= 16 and _digit_count(text[end:right]) > 0


def _match_street_address(text: str, start: int, end: int, floor: int) -> MatchResult:
    left = start
    for word_count in range(4):
        right = left
        left = _scan_left(text, left, floor, _ALNUM)
        if word_count and text[left:right].isdigit():
            return left, end, right - left <= 5 and not text[end : end + 1].isalpha()
        if (
            left in (right, floor)
            or text[left - 1] != " "
            or text[left:right] in _STREET_NAME_STOPWORDS
        ):
            break
        left -= 1
    return start, end, False


# Anchors and matcher for each PII kind. Entry order breaks ties between spans with the same start.
PII_MATCHERS = {
    "email": (["@"], _match_email),
    "ip": (["9.9"], _match_ipv4),
    "card": (_CARD_PREFIX_PATTERNS, _match_card),
    "phone": (["+9"], _match_phone),
    "adjoining_card": (CARD_FORMATS, _match_adjacent_card),
    "adjoining_phone": (["+9"], _match_adjacent_phone),
    "local_phone": (["tel:", "phone:", "fax:"], _match_local_phone),
    "national_phone": (PHONE_FORMATS, partial(_match_formats, PHONE_FORMATS)),
    "ssn": (SSN_FORMATS, partial(_match_formats, SSN_FORMATS)),
    "ipv6": ([f":{char}" for char in ":9abcdef"], _match_ipv6),
    "url_login": (["://"], _match_url_credentials),
    "iban": ([f"{letter}99" for letter in ascii_lowercase], _match_iban),
    "account": (ACCOUNT_KEYWORDS, _match_account_number),
    "secret": (SECRET_KEYWORDS, _match_secret),
    "access_key": (KEY_PREFIXES, _match_access_key),
    "bearer_token": (["bearer "], partial(_match_credential, "._~+/=-")),
    "private_key": (["private key-----"], partial(_match_credential, "+/=\r\n")),
    "street": ([f" {name}" for name in STREET_TYPES], _match_street_address),
}


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton over all anchors.

    Each anchor maps to its length and the (kind index, matcher) pairs that it triggers.
    """
    matchers_by_anchor = defaultdict(list)
    for kind_index, (anchors, matcher) in enumerate(PII_MATCHERS.values()):
        for anchor in anchors:
            matchers_by_anchor[anchor].append((kind_index, matcher))
    automaton = ahocorasick.Automaton()
    for anchor, matchers in matchers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), matchers))
    automaton.make_automaton()
    return automaton


def find_pii_matches(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[str, int, int]]:
    """Return the valid (kind, start, end) matches, sorted by start and then by kind index.

    ASCII letters in `text` must already be lowercase.
    """
    kinds = list(PII_MATCHERS)
    scan_offsets = [0] * len(PII_MATCHERS)
    spans = []
    for last_index, (length, matchers) in automaton.iter(_mask_digits(text)):
        anchor_start = last_index + 1 - length
        for kind_index, matcher in matchers:
            if anchor_start >= scan_offsets[kind_index]:
                start, scan_offsets[kind_index], is_valid = matcher(
                    text, anchor_start, last_index + 1, scan_offsets[kind_index]
                )
                if is_valid:
                    spans.append((start, kind_index, scan_offsets[kind_index]))
    matches, max_end = [], 0
    for start, kind_index, end in sorted(spans):
        if kinds[kind_index] in BASE_KINDS or end > max_end:
            matches.append((kinds[kind_index], start, end))
            max_end = max(max_end, end)
    return matches
