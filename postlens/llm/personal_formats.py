"""Detection patterns, validation and format-preserving permutations for PII.

Each permutation function in ``FORMATS`` returns a valid value in the same format, or None for invalid
input. Length is also preserved, except for dates with a month name or without leading zeros.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date

from postlens.llm.feistel import Permutation

_MIN_DATE_ORDINAL = date(1900, 1, 1).toordinal()
_NUM_DAYS = date(2100, 1, 1).toordinal() - _MIN_DATE_ORDINAL
_ALPHANUMERIC = frozenset(string.ascii_letters + string.digits)
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# English month names. The abbreviations are their first three letters.
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
# Days of the month whose ordinal suffix is not "th".
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
# Countries whose IBANs end in a full group of four, keyed by length. Only the length identifies where these end.
_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}


def _permute_symbols(
    symbols: Sequence,
    alphabets: Sequence[Sequence],
    context: str,
    permutation: Permutation,
    is_valid: Callable,
) -> list:
    """Permute ``symbols`` within the set of sequences that have one symbol per alphabet and satisfy ``is_valid``."""

    def decode(number: int) -> list:
        decoded = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            decoded.append(alphabet[index])
        return decoded[::-1]

    number = 0
    for symbol, alphabet in zip(symbols, alphabets):
        number = number * len(alphabet) + alphabet.index(symbol)
    domain_size = math.prod(map(len, alphabets))
    return decode(
        permutation.move(
            number, domain_size, context, lambda candidate: is_valid(decode(candidate))
        )
    )


def _permute_text(
    text: str,
    context: str,
    permutation: Permutation,
    is_valid: Callable[[str], bool] = lambda text: True,
) -> str:
    """Permute lowercase alphanumeric text, mapping letters to letters and digits to digits."""
    alphabets = [
        string.digits if symbol.isdigit() else string.ascii_lowercase for symbol in text
    ]
    return "".join(
        _permute_symbols(
            text,
            alphabets,
            context,
            permutation,
            lambda candidate: is_valid("".join(candidate)),
        )
    )


def _normalize_value(value: str) -> str:
    """Keep only ASCII letters and digits, lowercased, so that formatting variants get the same pseudonym."""
    return "".join(symbol for symbol in value if symbol in _ALPHANUMERIC).lower()


def _restore_format(normalized: str, template: str) -> str:
    """Apply the separators, accented letters and capitalisation of ``template`` to ``normalized``."""
    symbols = iter(normalized)
    filled = (next(symbols) if old in _ALPHANUMERIC else old for old in template)
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(template, filled)
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(product // 10 + product % 10 for product in weighted) % 10)


def _permute_card_number(value: str, permutation: Permutation) -> str | None:
    digits = _normalize_value(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_text(digits[1:-1], f"card {digits[0]}", permutation)
    return _restore_format(payload + _luhn_check_digit(payload), value)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _permute_iban(value: str, permutation: Permutation) -> str | None:
    normalized = _normalize_value(value)
    country = normalized[:2]
    check_digits = normalized[2:4]
    account = normalized[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    permuted = _permute_text(account, f"iban {country}", permutation)
    return _restore_format(
        country + _iban_check_digits(country, permuted) + permuted, value
    )


def _is_valid_ssn(ssn: str) -> bool:
    return (
        ssn[:3] not in ("000", "666")
        and ssn[0] != "9"
        and ssn[3:5] != "00"
        and ssn[5:] != "0000"
    )


def _permute_ssn(value: str, permutation: Permutation) -> str | None:
    if not _is_valid_ssn(_normalize_value(value)):
        return None
    return _restore_format(
        _permute_text(_normalize_value(value), "ssn", permutation, _is_valid_ssn), value
    )


def _permute_phone(value: str, permutation: Permutation) -> str:
    """Permute the last ten digits, preserving any earlier digits and the first digit after a plus sign."""
    digits = _normalize_value(value)
    prefix_length = max(len(digits) - 10, value.startswith("+"))
    return _restore_format(
        digits[:prefix_length]
        + _permute_text(digits[prefix_length:], "phone", permutation),
        value,
    )


def _permute_ipv4(value: str, permutation: Permutation) -> str | None:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTETS[len(part)] for part in parts]
    if any(octet not in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(
        map(str, _permute_symbols(octets, alphabets, "ipv4", permutation, bool))
    )


def _permute_email(value: str, permutation: Permutation) -> str:
    prefix, _, tld = value.rpartition(".")
    return f"{_restore_format(_permute_text(_normalize_value(prefix), 'email', permutation), prefix)}.{tld}"


def _permute_calendar_date(
    year: int, month: int, day: int, permutation: Permutation
) -> date | None:
    """Permute a calendar date, or return None if it is invalid. All date formats share this permutation.

    Days of the month above 12 map to days above 12, and all others to 12 or below, so an unambiguous
    day-first date remains unambiguous.
    """
    try:
        day_offset = date(year, month, day).toordinal() - _MIN_DATE_ORDINAL
    except ValueError:
        return None

    def to_date(day_offset: int) -> date:
        return date.fromordinal(_MIN_DATE_ORDINAL + day_offset)

    return to_date(
        permutation.move(
            day_offset,
            _NUM_DAYS,
            "date",
            lambda candidate: (to_date(candidate).day > 12) == (day > 12),
        )
    )


def _permute_numeric_date(value: str, permutation: Permutation) -> str | None:
    """Permute a numeric date. Slash-separated dates are parsed month-first unless the first number exceeds 12."""
    separator = value.lstrip(string.digits)[0]
    parts = value.split(separator)
    if len(parts[0]) == 4:
        order = "year", "month", "day"
    elif separator != "/":
        order = "day", "month", "year"
    elif int(parts[0]) <= 12:
        order = "month", "day", "year"
    else:
        order = "day", "month", "year"
    fields = dict(zip(order, map(int, parts)))
    permuted = _permute_calendar_date(**fields, permutation=permutation)
    width = min(map(len, parts))
    return permuted and separator.join(
        str(getattr(permuted, field)).zfill(width) for field in order
    )


def _permute_textual_date(value: str, permutation: Permutation) -> str | None:
    """Permute a date with a month name, preserving abbreviation, capitalisation and ordinal day style."""
    month_token = re.search(r"[A-Z][A-Za-z]+\.?", value)[0]
    month_name = month_token.title()
    (day, suffix), (year, _) = re.findall(r"(\d+)([a-z]*)", value)
    permuted = _permute_calendar_date(
        int(year), _SHORT_MONTHS.index(month_name[:3]) + 1, int(day), permutation
    )
    if permuted is None:
        return None
    new_month = _MONTHS[permuted.month - 1]
    if month_name not in _MONTHS and len(new_month) > 3:
        new_month = new_month[:3] + month_name.lstrip(string.ascii_letters)
    new_day = f"{permuted.day:02d}" if day.startswith("0") else str(permuted.day)
    new_suffix = suffix and _ORDINAL_SUFFIXES.get(permuted.day, "th")
    new_month = new_month.upper() if month_token.isupper() else new_month
    replacements = {
        month_token: new_month,
        day + suffix: new_day + new_suffix,
        year: str(permuted.year),
    }
    return re.sub(r"[\w.]+", lambda match: replacements[match[0]], value)


_YEAR = r"(?:19|20)\d\d"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_MONTH_NAME = rf"{'|'.join(_MONTHS)}|(?:{'|'.join(_SHORT_MONTHS)}|Sept)\.?"
_MONTH = f"(?:{_MONTH_NAME}|{_MONTH_NAME.upper()})"
# Non-ASCII Latin letters.
_ACCENTED = "À-ÖØ-öø-ɏ"
# Treat underscores as boundaries, like spaces, since they often delimit values in keys and file names.
VALUE_START_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_VALUE_END_BOUNDARY = "(?![A-Za-z0-9])"
_NUMBER_END_BOUNDARY = rf"{_VALUE_END_BOUNDARY}(?!\.\d)"
_IBAN_FULL_GROUPS = "|".join(
    rf"(?<=(?:{countries})\d\d)(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
# Maps each PII type to its regex and permutation function. If two match at the same position, the earlier entry wins.
FORMATS = {
    "email": (
        rf"[\w{_ACCENTED}.%+-]{{1,64}}+@(?:[A-Za-z0-9{_ACCENTED}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}{_VALUE_END_BOUNDARY}",
        _permute_email,
    ),
    "iban": (
        rf"[A-Z]{{2}}\d\d(?:[A-Z0-9]{{11,30}}|{_IBAN_FULL_GROUPS}|(?: [A-Z0-9]{{4}}){{2,7}}(?: [A-Z0-9]{{1,3}})?)"
        + _VALUE_END_BOUNDARY,
        _permute_iban,
    ),
    "card": (
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})"
        + _NUMBER_END_BOUNDARY,
        _permute_card_number,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}" + _NUMBER_END_BOUNDARY, _permute_ssn),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}" + _NUMBER_END_BOUNDARY, _permute_ipv4),
    "phone": (
        r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:\)?[ .-]?\(?\d){7,14})"
        + _NUMBER_END_BOUNDARY,
        _permute_phone,
    ),
    "date": (
        rf"(?:{_YEAR}(?:-\d\d?-|/\d\d?/)\d\d?|\d\d?(?:\.\d\d?\.|/\d\d?/|-\d\d?-){_YEAR})(?:(?=T\d)|{_NUMBER_END_BOUNDARY})",
        _permute_numeric_date,
    ),
    "written_date": (
        rf"(?:{_DAY}[ -]{_MONTH}|{_MONTH} {_DAY}),?[ -]{_YEAR}{_NUMBER_END_BOUNDARY}",
        _permute_textual_date,
    ),
}
