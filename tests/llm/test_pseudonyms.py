"""Tests for Feistel-based pseudonymization. All personal data in this module is synthetic."""

import random
import re
from datetime import datetime

from pyspark.sql import functions as F

from demandtide.llm.feistel import permute, place
from demandtide.llm.jobs import pseudonymized_documents
from demandtide.llm.pseudonyms import pseudonymize
from tests.llm.plain_pseudonyms import VALUE_GENERATORS
from tests.llm.support import (
    assert_no_python_udfs,
    collect_sorted_by_id,
    documents,
    generate_text,
)

VALID_IDENTIFIERS = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "Ana.Pop7@mail.example.org": "email",
    "2000-02-29": "date",
    "29.02.2000": "date",
    "12/31/2099": "date",
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "666-45-6789",
    "123-00-6789",
    "1.2.3.256",
    "1.2.3.4.5",
]
INVALID_IDENTIFIERS += [
    "2001-02-29",
    "1899-12-31",
    "x2000-01-01",
    "42",
    "1900-02-29",
    "13/13/2000",
    "GB83WEST12345698765432",
]
INVALID_IDENTIFIERS += ["1999 2000 2001 2002 2003", "\ufdd0 \ufdd4 1"]


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def test_feistel_network_permutes_entire_mixed_radix_domain(spark):
    id_col = F.col("id")
    digits = F.array(
        place(id_col % 7 + 3, (3, 9)),
        place(F.floor(id_col / 7) % 10, (0, 9)),
        place(F.floor(id_col / 70), (0, 12)),
    )
    outputs = [
        tuple(row[0])
        for row in spark.range(910).select(permute(digits, "key", "test")).collect()
    ]
    domain = [(n % 7 + 3, n // 7 % 10, n // 70) for n in range(910)]
    assert sorted(outputs) == sorted(domain)
    assert sum(output == value for output, value in zip(outputs, domain)) < 8


def test_pseudonyms_are_consistent_valid_and_format_preserving(spark):
    texts = (
        [f"Écris à {value}." for value in VALID_IDENTIFIERS]
        + [f"See {value}." for value in INVALID_IDENTIFIERS]
        + [", ".join(VALID_IDENTIFIERS)]
    )
    result = pseudonymize(documents(spark, texts), "key")
    assert_no_python_udfs(result)
    *single_value_rows, (combined_text, pseudonyms) = collect_sorted_by_id(
        result, "text", "pseudonyms"
    )
    replacements = dict(zip(VALID_IDENTIFIERS, combined_text.split(", ")))

    assert [tuple(entry) for entry in pseudonyms] == list(
        zip(VALID_IDENTIFIERS.values(), replacements.values())
    )
    assert [text for text, _ in single_value_rows] == [
        f"Écris à {value}." for value in replacements.values()
    ] + texts[len(VALID_IDENTIFIERS) : -1]
    assert all(
        original != value and shape(original) == shape(value)
        for original, value in replacements.items()
    )
    assert all(
        passes_luhn(extract_digits(replacements[original]))
        for original, kind in VALID_IDENTIFIERS.items()
        if kind == "card"
    )
    assert all(int(octet) < 256 for octet in replacements["192.0.2.17"].split("."))
    assert (
        extract_digits(replacements["4111 1111 1111 1111"])
        == replacements["4111111111111111"]
    )
    assert extract_digits(replacements["+1 (202) 555-0143"]) == "1" + extract_digits(
        replacements["202.555.0143"]
    )
    assert datetime.fromisoformat(replacements["2000-02-29"]) == datetime.strptime(
        replacements["29.02.2000"], "%d.%m.%Y"
    )


def test_restore_requires_the_same_key(spark):
    text = "; ".join(
        [*VALID_IDENTIFIERS, "March 5, 1984", "5 March 1984", *INVALID_IDENTIFIERS] * 20
    )
    (pseudonymized,) = collect_sorted_by_id(
        pseudonymize(documents(spark, [text]), "key"), "text"
    )
    assert "1984" not in pseudonymized
    assert collect_sorted_by_id(
        pseudonymize(documents(spark, [pseudonymized]), "key", restore=True), "text"
    ) == [text]
    assert collect_sorted_by_id(
        pseudonymize(documents(spark, [pseudonymized]), "other", restore=True), "text"
    ) != [text]


def test_detects_pii_adjacent_to_alphanumerics_and_in_other_languages(spark):
    pii_patterns_by_text = {
        "in 2023 4111 1111 1111 1111 was used": "1111",
        "4111 1111 1111 1111 1226 and March 5, 4111 1111 1111 1111": "1111",
        "+33 1 23 45 67 89 4111 1111 1111 1111 123-45-6789": "67 89|1111|6789",
        "born 1984-03-05T10:00:00Z": "1984",
        "call 202-555-0143x12 \ufdd5": "0143",
        "иван.петров@пример.рф, 山田@example.org": "иван|петров|пример|山田",
        "25/12/1984, 5/3/1984, 5. März 1984, 5 août 1984, 5 de marzo de 1984": "1984",
        "DE89 3704 0044 0532 0130 00 2023, ES9121000418450200051332": "3704|0532|0200051332",
    }
    pseudonymized = collect_sorted_by_id(
        pseudonymize(documents(spark, pii_patterns_by_text), "key"), "text"
    )
    assert [
        re.findall(pattern, text)
        for pattern, text in zip(pii_patterns_by_text.values(), pseudonymized)
    ] == [[]] * len(pii_patterns_by_text)
    assert (
        pseudonymized[0].startswith("in 2023 4")
        and pseudonymized[3].endswith("T10:00:00Z")
        and pseudonymized[4].endswith("x12 \ufdd5")
    )
    assert collect_sorted_by_id(
        pseudonymize(documents(spark, pseudonymized), "key", restore=True), "text"
    ) == list(pii_patterns_by_text)


def test_random_adjacent_values_match_reference_and_round_trip(spark):
    rng, texts, expected = random.Random(1), [], []
    for n_values in [1, 2, 3, 4, 6] * 100 + [3000]:
        separators = rng.choices(
            [" ", " ", " ", ", ", "\n", f" {generate_text(1, 60)} "], k=n_values
        )
        values = [rng.choice(VALUE_GENERATORS)(rng, "key") for _ in separators]
        for index, corpus in enumerate((texts, expected)):
            corpus.append(
                "".join(
                    value[index] + separator
                    for value, separator in zip(values, separators)
                )
            )
    for inputs, expected_texts, restore in (
        (texts, expected, False),
        (expected, texts, True),
    ):
        actual_texts = collect_sorted_by_id(
            pseudonymize(documents(spark, inputs), "key", restore=restore), "text"
        )
        assert [
            pair
            for pair in zip(
                *(
                    " ".join(text_list).split()
                    for text_list in (actual_texts, expected_texts)
                )
            )
            if len(set(pair)) > 1
        ] == []
        assert actual_texts == expected_texts


def test_job_replaces_only_pii_in_sample_data(spark, sample_dir):
    original_texts = collect_sorted_by_id(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
    )
    pattern = r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    n_values = 0
    for original, pseudonymized in zip(
        original_texts,
        collect_sorted_by_id(pseudonymized_documents(spark, sample_dir), "text"),
        strict=True,
    ):
        values = [
            value
            for value in re.findall(pattern, original)
            if not value.isdecimal() or passes_luhn(value)
        ]
        n_values += len(values)
        assert shape(original) == shape(pseudonymized) and (
            original == pseudonymized
        ) == (not values)
        assert not any(value in pseudonymized for value in values)
    assert n_values > 20
