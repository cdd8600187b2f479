"""A pure-Python reference implementation of pseudonymization, with synthetic PII generators."""

import calendar
import hashlib
import re
from datetime import date, timedelta

import xxhash

SPARK_HASH_SEED = 42
ALPHABETS = [("0", "9"), ("a", "z"), ("à", "ö"), ("ø", "þ"), ("а", "я")]
DAYS = [date(2001, 1, 1) + timedelta(offset) for offset in range(365)]
GERMAN_MONTHS = "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split()
DATE_FORMATS = [
    "{0:%Y-%m-%d}",
    "{0:%Y-%m-%d}T10:00:00Z",
    "{0.day}.{0.month}.{0.year}",
    "{0:%m/%d/%Y}",
    "{0.month}/{0.day}/{0.year}",
    "{0:%B} {0.day}, {0.year}",
    "{0.day}. {1} {0.year}",
]


def feistel_encrypt(values, ranges, key, pii_type):
    lower_bounds = [low for low, _ in ranges]
    radices = [high - low + 1 for low, high in ranges]
    digits = [value - low for value, low in zip(values, lower_bounds)]
    for round_no in range(10):
        hash_inputs = [
            ",".join(map(str, part))
            for part in ([round_no], radices, digits[1 - round_no % 2 :: 2])
        ]
        round_hash = hashlib.sha256(
            "|".join(
                [hashlib.sha256(key.encode()).hexdigest(), pii_type, *hash_inputs]
            ).encode()
        )
        seed = xxhash.xxh64_intdigest(round_hash.hexdigest().encode(), SPARK_HASH_SEED)
        for index in range(round_no % 2, len(digits), 2):
            shift_bytes = xxhash.xxh64_digest(index.to_bytes(4, "little"), seed)
            digits[index] = (
                digits[index] + int.from_bytes(shift_bytes, signed=True)
            ) % radices[index]
    return [digit + low for digit, low in zip(digits, lower_bounds)]


def luhn_checksum(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def fill_digits(template, digits):
    return re.sub(
        "#", lambda _, digit_iter=iter(digits): str(next(digit_iter)), template
    )


def card(draw, key):
    template = draw.choice(
        [
            "#" * 13,
            "#" * 19,
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ]
    )
    payload = [draw.randint(2, 6), *draw.choices(range(10), k=template.count("#") - 2)]
    original = [*payload, -luhn_checksum([*payload, 0]) % 10]
    positions_to_encrypt = [
        index
        for index in range(len(original) - 1, 0, -1)
        if (len(original) - 1 - index) % 4
    ]
    encrypted_digits = dict(
        zip(
            positions_to_encrypt,
            feistel_encrypt(
                [original[index] for index in positions_to_encrypt],
                [(0, 9)] * len(positions_to_encrypt),
                key,
                "card",
            ),
        )
    )
    pseudonym = [
        encrypted_digits.get(index, digit) for index, digit in enumerate(original)
    ]
    for end in range(len(original), 0, -4):
        group = slice(max(end - 4, 0), end)
        pseudonym[end - 1] = (
            pseudonym[end - 1]
            + luhn_checksum(original[group])
            - luhn_checksum(pseudonym[group])
        ) % 10
    year_prefix = draw.choice(["", f"in {draw.randint(1990, 2030)} "])
    return year_prefix + fill_digits(template, original), year_prefix + fill_digits(
        template, pseudonym
    )


def iban(draw, key):
    def format_iban(account):
        check_digits = (
            98 - int("".join(str(int(char, 36)) for char in f"{account}GB00")) % 97
        )
        return separator.join(re.findall(".{1,4}", f"GB{check_digits:02}{account}"))

    account = f"WEST{draw.randrange(10**14):014}"
    separator = draw.choice(["", " "])
    pseudonym = feistel_encrypt(
        account.encode(), [b"AZ"] * 4 + [b"09"] * 14, key, "iban"
    )
    return format_iban(account), format_iban(bytes(pseudonym).decode())


def ssn(draw, key):
    ranges = [draw.choice([(1, 665), (667, 899)]), (1, 99), (1, 9999)]
    original = [draw.randint(*bounds) for bounds in ranges]
    return tuple(
        "{:03}-{:02}-{:04}".format(*parts)
        for parts in (original, feistel_encrypt(original, ranges, key, "ssn"))
    )


def ip(draw, key):
    ranges = draw.choices([(0, 9), (10, 99), (100, 255)], k=4)
    original = [draw.randint(*bounds) for bounds in ranges]
    return tuple(
        ".".join(map(str, octets))
        for octets in (original, feistel_encrypt(original, ranges, key, "ip"))
    )


def phone(draw, key):
    template = draw.choice(
        ["+1 (###) ###-####", "###.###.####", "###-###-####x12", "+44 ## #### ####,"]
    )
    original = draw.choices(range(10), k=10)
    return fill_digits(template, original), fill_digits(
        template, feistel_encrypt(original, [(0, 9)] * 10, key, "phone")
    )


def email(draw, key):
    prefix = f"{draw.choice(['Ana.Pop', 'Иван.петров', 'zoë_MÜLLER+'])}{draw.randrange(99)}@mail.example."
    alnum_chars = [char for char in prefix.lower() if char.isalnum()]
    ranges = [
        next((ord(low), ord(high)) for low, high in ALPHABETS if low <= char <= high)
        for char in alnum_chars
    ]
    encrypted_chars = map(
        chr, feistel_encrypt(map(ord, alnum_chars), ranges, key, "email")
    )
    pseudonym_chars = (
        (
            next(encrypted_chars).upper()
            if char.isupper()
            else next(encrypted_chars) if char.isalnum() else char
        )
        for char in prefix
    )
    return f"{prefix}org", f"{''.join(pseudonym_chars)}org"


def day(draw, key):
    def get_format_class(value):
        return value.month < 10, value.day < 10, value.day <= 12

    original = date(1900, 1, 1) + timedelta(draw.randrange(73_049))
    if (
        (original.month, original.day) == (2, 29)
        or calendar.isleap(original.year)
        and draw.random() < 0.3
    ):
        high, low = feistel_encrypt(
            divmod((original.year - 1904) // 4, 7), [(0, 6)] * 2, key, "date"
        )
        original, pseudonym = date(original.year, 2, 29), date(
            1904 + 4 * (7 * high + low), 2, 29
        )
    else:
        sorted_days = sorted(DAYS, key=get_format_class)
        same_format_indices = [
            index
            for index, candidate in enumerate(sorted_days)
            if get_format_class(candidate) == get_format_class(original)
        ]
        components = [original.year, sorted_days.index(original.replace(2001))]
        year, index = feistel_encrypt(
            components,
            [(1900, 2099), (same_format_indices[0], same_format_indices[-1])],
            key,
            "date",
        )
        pseudonym = sorted_days[index].replace(year)
    date_format = draw.choice(DATE_FORMATS + ["{0:%d/%m/%Y}"] * (original.day > 12))
    return tuple(
        date_format.format(value, GERMAN_MONTHS[value.month - 1])
        for value in (original, pseudonym)
    )


# Each generator returns a random value and its expected pseudonym.
VALUE_GENERATORS = [card, card, iban, ssn, ip, phone, email, day, day]
