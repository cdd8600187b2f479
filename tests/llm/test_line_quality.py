"""Test line filtering rules and the resulting decision to keep or reject each document."""

import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from demandtide.llm.boilerplate import BoilerplateRule
from demandtide.llm.jobs import line_quality_report
from demandtide.llm.line_quality import clean_lines
from tests.llm.support import collect_sorted_by_id, documents, generate_text, words

BODY = generate_text(1, 48)


def test_each_rule_removes_only_matching_lines(spark):
    violation_by_line = {
        "Copyright 2020. All Rights Reserved.": "boilerplate",
        "Home | Privacy Policy | Contact": "boilerplate",
        "Home | About us | Contact.": "navigation",
        "Shop > Chairs > Office chairs": "navigation",
        "A heading without a full stop": "punctuation",
        "Yes. And then it goes on and on": "punctuation",
        "BUY!! THIS!! RIGHT!! NOW!!": "punctuation",
        'She said "it is late."\r': None,
        "A finished sentence that is longer than its tail. The tail": None,
        "这是一个句子。": None,
        "Either a | b is true or neither of the two is.": None,
        " ".join(words(2, 30)) + " says the privacy policy.": None,
        " \t": None,
    }
    notices = "\n".join(
        line
        for line, violation in violation_by_line.items()
        if violation == "boilerplate"
    )
    texts = [f"{BODY}\n{line}" for line in violation_by_line] + [
        f"{generate_text(seed, 30)}\n{notices}" for seed in range(10, 14)
    ]
    cleaned_df = clean_lines(documents(spark, texts)).filter(
        F.col("doc_id") < len(violation_by_line)
    )
    rules = ("boilerplate", "navigation", "punctuation")
    assert collect_sorted_by_id(
        cleaned_df, "clean_text", *(f"n_{rule}_lines" for rule in rules), "kept"
    ) == [
        (
            BODY if violation else f"{BODY}\n{line}",
            *(int(rule == violation) for rule in rules),
            True,
        )
        for line, violation in violation_by_line.items()
    ]


def test_removes_boilerplate_in_any_language_and_preserves_prose(spark):
    notices = [
        "Alle Rechte vorbehalten.",
        "We use cookies to improve your experience.",
        "Copyright {} Acme Inc.",
    ]
    notices += [
        "Tous droits réservés !",
        "Todos los derechos reservados.",
        "版权所有。",
    ]
    sentence = "The prisoner was released under the amnesty of 1953."
    bodies = [generate_text(seed, 84) for seed in range(30)]
    texts_with_footer = [
        f"{body}\n{notices[i % 6].format(2000 + i)}" for i, body in enumerate(bodies)
    ]
    unchanged_texts = [
        *(
            f"{generate_text(seed, 36)}\n{sentence}\n{generate_text(-seed, 36)}"
            for seed in range(100, 120)
        ),
        f"{sentence}\n{generate_text(120, 36)}",
        *(
            f"{generate_text(seed, 36)}\nOnly four unrelated pages end like this."
            for seed in range(130, 134)
        ),
        *(
            f"A story that is often copied.\n{generate_text(140, 36, 36)} Copy {i}."
            for i in range(20)
        ),
    ]
    text_with_inner_notice = f"{generate_text(150, 36)}\nALLE RECHTE – vorbehalten!\n{generate_text(151, 36)}"
    cleaned_texts = collect_sorted_by_id(
        clean_lines(
            documents(
                spark, [*texts_with_footer, *unchanged_texts, text_with_inner_notice]
            )
        ),
        "clean_text",
    )
    assert cleaned_texts == [
        *bodies,
        *unchanged_texts,
        f"{generate_text(150, 36)}\n{generate_text(151, 36)}",
    ]


def test_rejects_document_with_over_80_percent_boilerplate(spark):
    texts = [
        f"{generate_text('frame', 48, 8)}\n{generate_text(seed, size, 30)}"
        for seed, size in enumerate([30] * 6 + [12, 11])
    ]
    assert collect_sorted_by_id(
        clean_lines(documents(spark, texts), boilerplate=BoilerplateRule(edge_lines=6)),
        "kept",
    )[-2:] == [1, 0]


def reference_clean_lines(texts):
    """Return (line, violated rule or None) pairs for each text, using the default rules."""

    def normalize_line(line):
        chars = (
            char
            for char in line
            if char.encode().strip() and unicodedata.category(char)[0] not in "PZ"
        )
        return re.sub(r"\d+", "0", "".join(chars).lower()) if len(line) <= 250 else None

    doc_groups_by_line = defaultdict(lambda: defaultdict(bool))
    for text in texts:
        nonblank_lines = [
            line for line in (text or "").split("\n") if line.encode().split()
        ]
        longest_line = max(
            nonblank_lines, key=lambda line: (len(line), line), default=""
        )
        for i, line in enumerate(nonblank_lines):
            doc_groups_by_line[normalize_line(line)][longest_line[:32]] |= (
                i < 3 or i >= len(nonblank_lines) - 3
            )
    boilerplate_keys = {
        key
        for key, groups in doc_groups_by_line.items()
        if len(groups) >= 5 and 5 * sum(groups.values()) >= 4 * len(groups)
    }

    def find_violation(line):
        n_words = len(line.encode().split())
        sentence_ends = [
            match.end()
            for match in re.finditer(
                r"""(?a)([.!?…؟।]["'”’»)\]]*(?!\S)|[。！？])\s*""", line
            )
        ]
        rule_results = {
            None: n_words == 0,
            "boilerplate": normalize_line(line) in boilerplate_keys - {None},
            "navigation": 4 * len(re.findall(r"\|| [>›•·] ", line)) >= n_words,
            "punctuation": 2 * max(sentence_ends, default=0) < len(line)
            or 4 * len(re.findall("[!?#*$%&<>~^=]{2,}", line)) >= n_words,
        }
        return next((name for name, applies in rule_results.items() if applies), None)

    return [
        [(line, find_violation(line)) for line in (text or "").split("\n")]
        for text in texts
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
def test_job_matches_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    texts = collect_sorted_by_id(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "text"
    )
    rows = line_quality_report(spark, data_dir).orderBy("doc_id").collect()
    for row, text, lines in zip(rows, texts, reference_clean_lines(texts), strict=True):
        clean_text = "\n".join(line for line, violation in lines if not violation)
        n_clean_words = len(clean_text.encode().split())
        assert (
            row.clean_text == (text and clean_text)
            and row.n_lost_words == row.n_words - n_clean_words
        )
        n_content_words = sum(
            len(line.encode().split())
            for line, violation in lines
            if violation != "boilerplate"
        )
        assert row.kept == (
            not row.base_failed
            and 5 * n_content_words >= row.n_words
            and 2 * n_clean_words >= n_content_words
        )
        for rule in ("boilerplate", "navigation", "punctuation"):
            assert row[f"n_{rule}_lines"] == sum(
                violation == rule for _, violation in lines
            )


def test_keep_decision_at_threshold_boundaries(spark):
    def make_text_with_repeated_line(n_other_words):
        repeated_line = " ".join(words(3, 9)) + "."
        return f"{repeated_line}\n{generate_text(4, n_other_words)}\n{repeated_line}"

    texts_with_invalid_line = [
        f"{BODY}\n{' '.join(words(5, count))}" for count in (48, 49)
    ]
    cleaned_df = clean_lines(
        documents(
            spark,
            [
                *texts_with_invalid_line,
                generate_text(6, 20),
                generate_text(6, 19),
                make_text_with_repeated_line(42),
                make_text_with_repeated_line(41),
            ],
        )
    )
    assert collect_sorted_by_id(
        cleaned_df, "n_lost_words", "n_repeat_words", "base_failed", "kept"
    ) == [
        (48, 0, False, True),
        (49, 0, False, False),
        (0, 0, False, True),
        (0, 0, True, False),
        (0, 18, False, True),
        (0, 18, True, False),
    ]


def test_custom_rules_replace_defaults(spark):
    cleaned_df = clean_lines(
        documents(spark, ["one\ntwo words"]),
        {"short": lambda line, n_words: n_words < 2},
        min_words=1,
    )
    assert collect_sorted_by_id(cleaned_df, "clean_text", "n_short_lines", "kept") == [
        ("two words", 1, True)
    ]


def test_keep_decisions_agree_with_sample_labels(spark, sample_dir):
    labeled_df = line_quality_report(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.filter("n_words >= 20")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.05
    assert labeled_df.filter("quality = 1 and not base_failed and not kept").isEmpty()


def test_filtering_on_kept_evaluates_repetition_udf_once(spark, small_dir, capsys):
    clean_lines(spark.read.parquet(f"{small_dir}/documents.parquet")).filter(
        "kept"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
