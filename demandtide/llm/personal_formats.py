"""PII types and formats: detection, validation, and conversion to and from mixed-radix digits."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache
from itertools import groupby
from unicodedata import ucd_3_2_0

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandtide.functions.evaluation import let
from demandtide.llm.feistel import place

NATIONAL_NUMBER_DIGITS = 10
MIN_CARD_DIGITS = 13

# Code point offset from an uppercase letter to its lowercase form in the Latin, Greek and Cyrillic alphabets.
CASE_OFFSET = 32

# Dates are permuted within this year range, which contains 7 x 7 leap years.
FIRST_YEAR = 1900
LAST_YEAR = 2099
FIRST_LEAP_YEAR = 1904

# Date pattern templates and their month names for English, German, French and Spanish.
MONTH_NAMES = {
    r"(?:\d\d? {0}|{0} \d\d?,)": (
        "January February March April May June July August September October November December"
    ),
    r"\d\d?\. {0}": "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
    r"\d\d? {0}": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    r"\d\d? de {0} de": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
}

# Single Euro Payments Area (SEPA) countries, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "MK SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE ME RS VA",
    23: "GI",
    24: "AD CZ ES MD RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "AL CY HU PL",
    31: "MT",
}


@dataclass(frozen=True)
class PiiType:
    """A PII type, encoded as a mixed-radix number so that every number decodes to a valid value.

    ``places`` encodes a value as an array of :func:`place` digits; the array or an element is null for invalid input.
    ``written`` renders replacement digits in the format of the original value.
    """

    name: str
    places: Callable[[Column], Column]
    written: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class PiiFormat:
    """A text format of a PII type. If values can overlap, ``pattern`` matches the whole run and ``parts`` splits it."""

    kind: PiiType
    pattern: str
    parts: Callable[[Column], Column] = F.array


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` in ``text`` with the corresponding element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda segment, new: F.concat_ws("", segment, new),
    )
    return F.array_join(segments, "")


@cache
def alphabets() -> list[tuple[int, int]]:
    """Return the contiguous code point ranges of digits, uppercase letters, lowercase letters and other letters.

    Uses the frozen Unicode 3.2 tables so that pseudonyms stay stable across upgrades.
    """

    def classify(code: int) -> tuple | None:
        character = chr(code)
        category = ucd_3_2_0.category(chr(code))
        if not (
            category[0] == "L" and character.isalpha() or character in "0123456789"
        ):
            return None
        return (
            ord(character.lower()[0]) - code == CASE_OFFSET,
            code - ord(character.upper()[0]) == CASE_OFFSET,
        )

    return _find_run_bounds(map(classify, range(0x30000)))


def _encode_email(value: Column) -> Column:
    """Encode digits and letters of any script within their alphabet. Punctuation, combining marks and the TLD are preserved."""
    lows, highs = (_array_literal(bounds) for bounds in zip(*alphabets()))

    def encode_code_point(code: Column) -> Column:
        alphabet_index = F.size(F.filter(lows, lambda low: low <= code)) - 1
        return let(
            alphabet_index,
            lambda index: place(code, (lows[index], highs[index]), (code, code)),
        )

    return F.transform(
        F.transform(_email_characters(value), _fold_case), encode_code_point
    )


def _format_email(value: Column, codes: Column) -> Column:
    def restore_case(original: Column, code: Column) -> Column:
        return F.printf(F.lit("%c"), code + F.ascii(original) - _fold_case(original))

    prefix = replace_matches(
        _strip_tld(value),
        _EMAIL_CHARACTER,
        F.zip_with(_email_characters(value), codes, restore_case),
    )
    return F.concat(prefix, F.substring_index(value, ".", -1))


def _strip_tld(value: Column) -> Column:
    return F.regexp_replace(value, "[^.]*$", "")


def _email_characters(value: Column) -> Column:
    return _extract_matches(_strip_tld(value), _EMAIL_CHARACTER)


def _fold_case(character: Column) -> Column:
    lower_code = F.ascii(F.lower(character))
    code = F.ascii(character)
    return F.when(lower_code - code == CASE_OFFSET, lower_code).otherwise(code)


def _encode_iban(value: Column) -> Column:
    """Encode an IBAN that passes the mod-97 check. The country code is preserved and the check digits are recomputed."""
    account = _extract_matches(F.substr(value, F.lit(5)), "[^ ]")
    ranges = ((ord("0"), ord("9")), (ord("A"), ord("Z")))
    is_valid = _iban_prefix(value, account) == F.substring(value, 1, 4)
    return F.when(
        is_valid,
        F.transform(account, lambda character: place(F.ascii(character), *ranges)),
    )


def _format_iban(value: Column, codes: Column) -> Column:
    account = F.transform(codes, F.char)
    return F.concat(
        _iban_prefix(value, account),
        replace_matches(F.substr(value, F.lit(5)), "[^ ]", account),
    )


def _iban_prefix(value: Column, account: Column) -> Column:
    """Return the country code of ``value`` followed by the check digits for the ``account`` characters."""
    country = F.substring(value, 1, 2)
    numbers = F.transform(
        F.concat(account, F.split(country, "")),
        lambda character: F.conv(character, 36, 10).cast("int"),
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return F.printf(F.lit("%s%02d"), country, 98 - remainder * 100 % 97)


def _encode_card(value: Column) -> Column:
    """Encode a Luhn-valid card number, preserving the network digit and the Luhn sum of each four-digit group.

    This keeps the pseudonym valid, and adjacent numbers form a valid card with part of it only if they did before.
    """
    reversed_digits = F.reverse(_extract_digits(F.substr(value, F.lit(2))))
    return F.when(
        _is_valid_card(value),
        _encode_decimal_digits(
            F.filter(reversed_digits, lambda _, index: index % 4 != 0)
        ),
    )


def _format_card(value: Column, free: Column) -> Column:
    def restore_luhn_sum(digit: Column, index: Column) -> Column:
        old_sum, new_sum = (
            _luhn_sum(F.slice(digits, index + 1, 4))
            for digits in (old_digits, new_digits)
        )
        return F.when(index % 4 == 0, F.pmod(digit + old_sum - new_sum, 10)).otherwise(
            digit
        )

    old_digits = F.reverse(_extract_digits(value))
    new_digits = F.transform(
        old_digits,
        lambda digit, index: F.coalesce(
            F.when(index % 4 != 0, F.get(free, (index * 3 / 4).cast("int"))), digit
        ),
    )
    return replace_matches(
        value, "[0-9]", F.reverse(F.transform(new_digits, restore_luhn_sum))
    )


def _split_card_run(run: Column) -> Column:
    """Split a run of four-digit groups into valid card numbers and other tokens, preferring the later card on overlap."""
    # Four groups and the three separators between them.
    window_size = 7

    def split_tokens(tokens: Column) -> Column:
        def flag_card_end(_: Column, index: Column) -> Column:
            window = F.array_join(
                F.slice(tokens, index + 2 - window_size, window_size), ""
            )
            return F.when(
                (index >= window_size - 1) & (index % 2 == 0),
                F.when(_is_valid_card(window), "y"),
            )

        def append_delimiter(token: Column, flag: Column) -> Column:
            return F.when(flag == " ", token).otherwise(F.concat(token, F.lit("\n")))

        # One flag per token, in reverse order. A space marks a token of a selected card other than its last.
        end_flags = F.reverse(F.array_join(F.transform(tokens, flag_card_end), "", "n"))
        split_flags = F.reverse(
            F.regexp_replace(
                end_flags, "y".ljust(window_size, "."), "y".ljust(window_size)
            )
        )
        return F.split(
            F.array_join(
                F.zip_with(tokens, F.split(split_flags, ""), append_delimiter), ""
            ),
            "\n",
        )

    return let(_extract_matches(run, "[0-9]+|."), split_tokens)


def _encode_ssn(value: Column) -> Column:
    """Encode the area, group and serial number, each within its issuable range."""
    parts = _extract_numbers(value)
    return F.array(
        place(parts[0], (1, 665), (667, 899)),
        place(parts[1], (1, 99)),
        place(parts[2], (1, 9999)),
    )


def _format_ssn(value: Column, parts: Column) -> Column:
    return F.printf(F.lit("%03d-%02d-%04d"), parts[0], parts[1], parts[2])


def _encode_phone(value: Column) -> Column:
    """Encode only the last ten digits, so a number is pseudonymized consistently with or without its country code."""
    return _encode_decimal_digits(
        F.reverse(F.slice(F.reverse(_extract_digits(value)), 1, NATIONAL_NUMBER_DIGITS))
    )


def _format_phone(value: Column, national: Column) -> Column:
    digits = _extract_digits(value)
    return replace_matches(
        value,
        "[0-9]",
        F.concat(F.slice(digits, 1, F.size(digits) - F.size(national)), national),
    )


def _encode_ip(value: Column) -> Column:
    """Encode an IPv4 address, preserving the number of digits in each octet."""
    return F.transform(
        _extract_numbers(value),
        lambda octet: place(octet, (0, 9), (10, 99), (100, 255)),
    )


def _format_ip(value: Column, octets: Column) -> Column:
    return replace_matches(value, "[0-9]+", octets)


def _encode_date(value: Column) -> Column:
    """Encode a date so that it maps to the same replacement in every format, and leap days map to leap days.

    Month and day keep their digit counts, and a day above 12 stays above 12, so the field order is parsed as before.
    """

    def encode_ymd(ymd: Column) -> Column:
        year, month_day = ymd[0], 100 * ymd[1] + ymd[2]
        leap_index = F.when(year % 4 == 0, F.floor((year - FIRST_LEAP_YEAR) / 4))
        encoded_leap_day = F.array(
            place(F.floor(leap_index / 7), (0, 6)), place(leap_index % 7, (0, 6))
        )
        encoded_month_day = place(
            F.array_position(_array_literal(_MONTH_DAYS), month_day) - 1,
            *_find_run_bounds(map(_month_day_shape, _MONTH_DAYS)),
        )
        return F.when(month_day == 229, encoded_leap_day).otherwise(
            F.array(place(year, (FIRST_YEAR, LAST_YEAR)), encoded_month_day)
        )

    fields, field_order, month_names = _parse_date_layout(value)
    year, month, day = (fields[F.instr(field_order, letter) - 1] for letter in "ymd")
    month = F.coalesce(
        month.try_cast("int"), F.array_position(month_names, month).cast("int")
    )
    return let(F.array(year.cast("int"), month, day.cast("int")), encode_ymd)


def _format_date(value: Column, new: Column) -> Column:
    def format_field(original: Column, index: Column) -> Column:
        number = ymd[
            F.instr(F.lit("ymd"), F.substr(field_order, index + 1, F.lit(1))) - 1
        ]
        return F.when(
            original.rlike("[0-9]"), F.lpad(number, F.length(original), "0")
        ).otherwise(F.get(month_names, number - 1))

    (fields, field_order, month_names), month_day = (
        _parse_date_layout(value),
        _array_literal(_MONTH_DAYS)[new[1]],
    )
    leap_day = F.array(FIRST_LEAP_YEAR + 4 * (7 * new[0] + new[1]), F.lit(2), F.lit(29))
    regular_day = F.array(new[0], (month_day / 100).cast("int"), month_day % 100)
    ymd = F.when(new[0] < FIRST_YEAR, leap_day).otherwise(regular_day)
    return replace_matches(value, _DATE_FIELD, F.transform(fields, format_field))


def _parse_date_layout(value: Column) -> tuple[Column, Column, Column]:
    """Return a date's three fields, their order and its locale's month names. 5/3/1984 is May 3; 5.3.1984 is March 5."""
    is_month_first = value.rlike(r"^(?:\p{L}|(?:0?[1-9]|1[0-2])[-/])")
    field_order = (
        F.when(value.rlike(r"^\d{4}"), "ymd")
        .when(is_month_first, "mdy")
        .otherwise("dmy")
    )
    month_names = F.coalesce(
        *(
            F.when(value.rlike(pattern), names)
            for pattern, names in _NAMED_DATES.items()
        )
    )
    return _extract_matches(value, _DATE_FIELD), field_order, F.split(month_names, " ")


def _month_day_shape(month_day: int) -> tuple[bool, bool, bool]:
    month, day = divmod(month_day, 100)
    return month < 10, day < 10, day <= 12


def _iban_pattern(length: int, countries: str) -> str:
    n_groups, remainder = divmod(length - 4, 4)
    last_group = f" ?[A-Z0-9]{{{remainder}}}" if remainder else ""
    return rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]{{4}}){{{n_groups}}}{last_group}"


# Days of a non-leap year as 100 * month + day, grouped by _month_day_shape.
_MONTH_DAYS = sorted(
    (
        int(f"{date(FIRST_YEAR, 1, 1) + timedelta(offset):%m%d}")
        for offset in range(365)
    ),
    key=_month_day_shape,
)

_EMAIL_CHARACTER = r"[\p{L}0-9]"
_DATE_FIELD = r"[0-9]+|\p{L}{3,}"
_NAMED_DATES = {
    template.format(f"(?:{names.replace(' ', '|')})") + r" \d{4}": names
    for template, names in MONTH_NAMES.items()
}
_NUMERIC_DATES = [
    rf"\d{{4}}{sep}\d\d?{sep}\d\d?|\d\d?{sep}\d\d?{sep}\d{{4}}"
    for sep in ("-", "/", r"\.")
]
_IBANS = "|".join(_iban_pattern(*entry) for entry in IBAN_COUNTRIES.items())
_MAILBOX = r"[\p{L}0-9][\p{L}\p{M}0-9._%+-]{0,63}+"
_DOMAIN = r"(?:[\p{L}\p{M}0-9-]{1,63}+\.){1,8}\p{L}{2,63}"

EMAIL = PiiType("email", _encode_email, _format_email)
IBAN = PiiType("iban", _encode_iban, _format_iban)
SSN = PiiType("ssn", _encode_ssn, _format_ssn)
IP = PiiType("ip", _encode_ip, _format_ip)
DATE = PiiType("date", _encode_date, _format_date)
PHONE = PiiType("phone", _encode_phone, _format_phone)
CARD = PiiType("card", _encode_card, _format_card)

# Formats with distinctive punctuation come before those that could consume digits of an adjacent value.
FORMATS = (
    PiiFormat(EMAIL, f"{_MAILBOX}@{_DOMAIN}"),
    PiiFormat(IBAN, rf"(?=[A-Z]{{2}}\d)(?:{_IBANS})"),
    PiiFormat(SSN, r"\d{3}-\d{2}-\d{4}"),
    PiiFormat(IP, r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}"),
    PiiFormat(DATE, rf"(?=[A-Z0-9])(?:{'|'.join([*_NUMERIC_DATES, *_NAMED_DATES])})"),
    PiiFormat(PHONE, r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
    PiiFormat(CARD, r"[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})"),
    PiiFormat(CARD, r"\d{4}(?:[ -]\d{4}){3,}", _split_card_run),
    PiiFormat(PHONE, r"\+\d(?:[ -]?\d){7,14}"),
)


def _find_run_bounds(keys: Iterable[tuple | None]) -> list[tuple[int, int]]:
    """Return the first and last index of each run of equal keys, skipping runs of None."""
    runs = (
        [index for index, _ in run]
        for key, run in groupby(enumerate(keys), lambda item: item[1])
        if key
    )
    return [(run[0], run[-1]) for run in runs]


def _array_literal(numbers: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, numbers))})")


def _extract_matches(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_matches(value, "[0-9]").cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return _extract_matches(value, "[0-9]+").cast("array<int>")


def _encode_decimal_digits(digits: Column) -> Column:
    return F.transform(digits, lambda digit: place(digit, (0, 9)))


def _is_valid_card(value: Column) -> Column:
    return let(
        F.reverse(_extract_digits(value)),
        lambda digits: (F.size(digits) >= MIN_CARD_DIGITS)
        & (_luhn_sum(digits) % 10 == 0),
    )


def _luhn_sum(reversed_digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return F.aggregate(
        F.transform(reversed_digits, apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
