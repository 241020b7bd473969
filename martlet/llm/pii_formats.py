"""PII formats: detection patterns, validation and format-preserving pseudonymization.

A format's ``replace`` takes a string that matches its pattern and returns another matching string,
or null if the input is invalid. Separators are excluded from the permutation, so a number maps to
the same digits regardless of spacing.
"""

from collections.abc import Callable
from datetime import date
from functools import partial
from string import ascii_lowercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.llm.expressions import all_matches, let
from martlet.llm.feistel import Feistel

# The years 1900 to 2099 have exactly 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = [17, 4_297]
# Cycle walking over dates terminates with probability 3/5 at each step.
_MAX_CYCLE_WALK_STEPS = 64

_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SECRET_LABEL_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)


class PiiFormat(NamedTuple):
    kind: str
    pattern: str
    replace: Callable[[Column, Feistel], Column]


def _extract_digits(value: Column) -> Column:
    return all_matches(value, "[0-9]").cast("array<bigint>")


def _format_like(value: Column, replacements: Column, pattern: str = "[0-9]") -> Column:
    """Replace the characters of ``value`` that match ``pattern`` with ``replacements``, in order."""
    separators = F.split(value, pattern)
    return F.array_join(
        F.zip_with(
            separators, replacements, lambda sep, char: F.concat_ws("", sep, char)
        ),
        "",
    )


def _permute_digits(digit_array: Column, cipher: Feistel, kept: Column | int) -> Column:
    """Permute all decimal digits except the first ``kept``."""
    n_permuted = F.size(digit_array) - kept
    permuted = cipher.permute(
        F.slice(digit_array, kept + 1, n_permuted),
        F.array_repeat(F.lit(10), n_permuted),
    )
    return F.concat(F.slice(digit_array, 1, kept), permuted)


def _with_luhn_digit(payload: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 1) | (digit == 9), digit).otherwise(2 * digit % 9)

    terms = F.transform(F.reverse(payload), apply_luhn_weight)
    total = F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, term: acc + term)
    return F.concat(payload, F.array(F.pmod(-total, 10)))


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    """Permute a card number, keeping the first (network) digit and recomputing the check digit."""
    digit_array = _extract_digits(value)
    payload = F.slice(digit_array, 1, F.size(digit_array) - 1)
    new_digits = let(_permute_digits(payload, cipher, kept=1), _with_luhn_digit)
    return F.when(
        _with_luhn_digit(payload) == digit_array, _format_like(value, new_digits)
    )


def _with_iban_check(iban: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    country = F.substring(iban, 1, 2)
    account = F.substr(iban, F.lit(5))
    rotated = all_matches(F.concat(account, country, F.lit("00")), "[A-Z0-9]")
    check_digits = 98 - F.aggregate(rotated, F.lit(0), update_mod97)
    return F.format_string("%s%02d%s", country, check_digits, account)


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    """Permute an IBAN, keeping the country code and any letters and recomputing the check digits."""
    permuted = _format_like(
        value, _permute_digits(_extract_digits(value), cipher, kept=2)
    )
    return F.when(_with_iban_check(value) == value, let(permuted, _with_iban_check))


def _pseudonymize_phone(value: Column, cipher: Feistel) -> Column:
    """Permute a phone number, keeping the +1 if North American and the first two digits otherwise."""
    digit_array = _extract_digits(value)
    prefix_length = F.when(value.rlike(r"^\+[2-9]"), 2).otherwise(
        F.size(digit_array) - 10
    )
    return _format_like(value, _permute_digits(digit_array, cipher, prefix_length))


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Map one valid SSN to another: no part is zero, and the area is below 900 and not 666."""

    def format_ssn(ranks: Column) -> Column:
        new_area = ranks[0] + F.when(ranks[0] < 665, 1).otherwise(2)
        return F.format_string("%03d-%02d-%04d", new_area, ranks[1] + 1, ranks[2] + 1)

    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = F.array(area - F.when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    return F.when(
        is_valid, let(cipher.permute(ranks, F.lit([898, 99, 9_999])), format_ssn)
    )


def _pseudonymize_ip_address(value: Column, cipher: Feistel) -> Column:
    """Permute an IPv4 address, keeping the number of digits in each octet."""
    octets = F.split(value, r"\.").cast("array<int>")

    def map_by_width(one_digit: int, two_digits: int, three_digits: int) -> Column:
        return F.transform(
            octets,
            lambda n: F.when(n < 10, one_digit)
            .when(n < 100, two_digits)
            .otherwise(three_digits),
        )

    lower_bounds = map_by_width(0, 10, 100)
    ranks = cipher.permute(
        F.zip_with(octets, lower_bounds, lambda n, low: n - low),
        map_by_width(10, 90, 156),
    )
    new_octets = F.zip_with(
        ranks, lower_bounds, lambda rank, low: (rank + low).cast("string")
    )
    return F.when(F.array_max(octets) <= 255, F.array_join(new_octets, "."))


def _permute_day(day: Column, cipher: Feistel) -> Column:
    day_index = F.datediff(day, F.lit(_FIRST_DAY))
    radix = _DAY_RADICES[1]
    permuted = cipher.permute(
        F.array(F.floor(day_index / radix), day_index % radix), F.lit(_DAY_RADICES)
    )
    offset = let(permuted, lambda ranks: (ranks[0] * radix + ranks[1]).cast("int"))
    return F.when(
        day.between(_FIRST_DAY, _LAST_DAY), F.date_add(F.lit(_FIRST_DAY), offset)
    )


def _pseudonymize_date(layout: str, value: Column, cipher: Feistel) -> Column:
    return F.date_format(_permute_day(F.try_to_date(value, layout), cipher), layout)


def _pseudonymize_day_first_date(value: Column, cipher: Feistel) -> Column:
    """Cycle-walk to a day after the 12th, so the new day cannot be mistaken for a month either."""

    def cycle_walk(day: Column, step: Column) -> Column:
        is_done = (step > 0) & (F.dayofmonth(day) > 12)
        return F.when(is_done, day).otherwise(_permute_day(day, cipher))

    steps = F.sequence(F.lit(0), F.lit(_MAX_CYCLE_WALK_STEPS))
    layout = "dd/MM/yyyy"
    return F.date_format(
        F.aggregate(steps, F.try_to_date(value, layout), cycle_walk), layout
    )


def _permute_characters(value: Column, cipher: Feistel) -> Column:
    """Map ASCII letters to letters of the same case, and digits to digits."""

    def get_alphabet(char: Column) -> Column:
        letters = F.when(char <= "Z", ascii_lowercase.upper()).otherwise(
            ascii_lowercase
        )
        return F.when(char <= "9", digits).otherwise(letters)

    chars = all_matches(value, "[A-Za-z0-9]")
    ranks = cipher.permute(
        F.transform(chars, lambda char: F.position(char, get_alphabet(char)) - 1),
        F.transform(chars, lambda char: F.length(get_alphabet(char))),
    )
    new_chars = F.zip_with(
        chars,
        ranks,
        lambda char, rank: F.substring(get_alphabet(char), rank.cast("int") + 1, 1),
    )
    return _format_like(value, new_chars, "[A-Za-z0-9]")


def _permute_between_affixes(parts: str, value: Column, cipher: Feistel) -> Column:
    """Split ``value`` into the three capture groups of the regex ``parts`` and permute the second."""
    prefix, body, suffix = (
        F.regexp_extract(value, parts, group) for group in (1, 2, 3)
    )
    return F.concat(prefix, _permute_characters(body, cipher), suffix)


# If several patterns match at the same position, the first one listed takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\w\p{L}][\w\p{L}.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        partial(_permute_between_affixes, r"()(.*)(\..*)"),
    ),
    PiiFormat(
        "secret",
        r"A[KS]IA[A-Z0-9]{16}",
        partial(_permute_between_affixes, "(.{4})(.*)()"),
    ),
    PiiFormat(
        "secret",
        _SECRET_LABEL_PATTERN + r"(?=[\w+/-]{0,63}\d)[\w+/-]{8,}+",
        partial(_permute_between_affixes, f"({_SECRET_LABEL_PATTERN})(.*)()"),
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z\d]{4}(?: \d{4}){1,6}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+1(?:[ -]?\d){10}|\+[2-9](?:[ -]?\d){7,14}",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "ip", r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})", _pseudonymize_ip_address
    ),
    PiiFormat("date", r"\d{4}-\d\d-\d\d", partial(_pseudonymize_date, "yyyy-MM-dd")),
    PiiFormat("date", r"\d\d\.\d\d\.\d{4}", partial(_pseudonymize_date, "dd.MM.yyyy")),
    PiiFormat(
        "date", r"(?:0\d|1[0-2])/\d\d/\d{4}", partial(_pseudonymize_date, "MM/dd/yyyy")
    ),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", _pseudonymize_day_first_date),
    PiiFormat(
        "date",
        _MONTH_PATTERN + r" [1-9]\d?, \d{4}",
        partial(_pseudonymize_date, "MMMM d, yyyy"),
    ),
    PiiFormat(
        "date",
        r"[1-9]\d? " + _MONTH_PATTERN + r" \d{4}",
        partial(_pseudonymize_date, "d MMMM yyyy"),
    ),
)
