"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too many words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.functions.evaluation import evaluate_once, let
from demandtide.llm.boilerplate import BoilerplateRule
from demandtide.llm.documents import (
    WORD_PATTERN,
    count_words,
    map_texts,
    text_or_empty,
    with_struct_fields,
)

# A predicate on a line's text and word count that is true if the line should be removed.
LineRule = Callable[[Column, Column], Column]

MIN_WORDS = 20

# A line is navigation (or noise) if it has at least one separator (or punctuation run) per this many words.
WORDS_PER_PUNCTUATION_MARK = 4
MENU_SEPARATOR_PATTERN = r"\|| [>›•·] "
PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>~^=]{2,}"

COMPLETE_SENTENCES_PATTERN = r"""(?s)^.*(?:[.!?…؟।]["'”’»)\]]*(?!\S)|[。！？])\s*"""

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8


def is_navigation(line: Column, n_words: Column) -> Column:
    """Check whether a line looks like a menu or breadcrumb trail: short labels between separators."""
    return (
        F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)) * WORDS_PER_PUNCTUATION_MARK
        >= n_words
    )


def is_badly_punctuated(line: Column, n_words: Column) -> Column:
    """Check whether a line is mostly outside complete sentences or has many punctuation runs like ``!!`` or ``###``."""
    is_fragment = F.length(
        F.regexp_extract(line, COMPLETE_SENTENCES_PATTERN, 0)
    ) * 2 < F.length(line)
    return is_fragment | (
        F.regexp_count(line, F.lit(PUNCTUATION_RUN_PATTERN))
        * WORDS_PER_PUNCTUATION_MARK
        >= n_words
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "punctuation": is_badly_punctuated,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    *,
    boilerplate: BoilerplateRule | None = BoilerplateRule(),
    max_boilerplate_percent: int = 80,
    max_lost_percent: int = 50,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Remove lines that are ``boilerplate`` or fail any of the ``rules``, and flag documents by how much was removed.

    Adds
    - ``clean_text``: the text without the failing lines. Blank lines are not checked and are always kept;
    - ``boilerplate_lines``: the zero-based indices of the boilerplate lines;
    - ``n_boilerplate_lines`` and ``n_<rule>_lines``: each line counts towards the first rule it fails;
    - ``n_lost_words``: the number of words removed, of which ``n_boilerplate_words`` were boilerplate;
    - ``n_words`` and ``n_repeat_words`` (words covered by a repeated 8-gram), both for the original text;
    - ``base_failed``: the original text is too short or too repetitive, regardless of the line rules;
    - ``kept``: the base checks pass, at most ``max_boilerplate_percent`` of the words are boilerplate, and at most
      ``max_lost_percent`` of the rest were removed. Boilerplate has its own limit as it says little about the content.

    A null or empty text has no words, is not kept and is left unchanged. Each row is evaluated in full, in linear
    time. Duplicate rows get the same result, and null ids are treated like any other id. Only the boilerplate rule
    compares documents, so ``boilerplate=None`` avoids all shuffles.
    Output columns overwrite input columns of the same name, and empty input gives empty output.
    """
    rule_names = ["boilerplate", *rules] if boilerplate else list(rules)
    if boilerplate:
        docs = boilerplate.mark(docs)

    def classify_line(line: Column, line_index: Column, n_words: Column) -> Column:
        failed_rule = F.when(n_words == 0, F.lit(None).cast("string"))
        if boilerplate:
            failed_rule = failed_rule.when(
                F.array_contains("boilerplate_lines", line_index), "boilerplate"
            )
        for name, rule in rules.items():
            failed_rule = failed_rule.when(rule(line, n_words), name)
        return F.struct(
            line.alias("text"), n_words.alias("n_words"), failed_rule.alias("fault")
        )

    def summarize_lines(lines: Column) -> Column:
        valid_lines = F.filter(lines, lambda line: line.fault.isNull())
        return F.struct(
            F.when(F.isnotnull("text"), F.array_join(valid_lines["text"], "\n")).alias(
                "clean_text"
            ),
            *(
                _count_failing_lines(lines, name).alias(f"n_{name}_lines")
                for name in rule_names
            ),
            _total_words(F.filter(lines, lambda line: line.fault.isNotNull())).alias(
                "n_lost_words"
            ),
            _total_words(
                F.filter(lines, lambda line: line.fault == "boilerplate")
            ).alias("n_boilerplate_words"),
            _total_words(lines).alias("n_words"),
        )

    lines = F.transform(
        _lines(),
        lambda line, line_index: let(
            count_words(line), partial(classify_line, line, line_index)
        ),
    )
    n_words = F.col("n_words")
    is_repetitive = F.col("n_repeat_words") * 100 > n_words * max_repeat_percent
    n_boilerplate_words = F.col("n_boilerplate_words")
    exceeds_boilerplate_limit = (
        n_boilerplate_words * 100 > n_words * max_boilerplate_percent
    )
    within_loss_limit = (F.col("n_lost_words") - n_boilerplate_words) * 100 <= (
        n_words - n_boilerplate_words
    ) * max_lost_percent
    with_repeat_counts = docs.withColumn(
        "n_repeat_words", evaluate_once(map_texts(_count_repeated_words, "bigint"))
    )
    return (
        with_struct_fields(with_repeat_counts, let(lines, summarize_lines))
        .withColumn("base_failed", (n_words < min_words) | is_repetitive)
        .withColumn(
            "kept",
            ~F.col("base_failed") & ~exceeds_boilerplate_limit & within_loss_limit,
        )
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the diagnostic metrics ``word_chars``, ``n_symbols`` and ``n_dup_lines``. All are 0 for a null text."""
    nonblank_lines = F.filter(_lines(), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "word_chars": F.length(F.regexp_replace(text_or_empty(), r"\s+", "")),
        "n_symbols": F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            nonblank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
    }
    return docs.withColumns(
        {name: metric.cast("bigint") for name, metric in metrics.items()}
    )


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _count_failing_lines(lines: Column, rule_name: str) -> Column:
    return F.size(F.filter(lines, lambda line: line.fault == rule_name)).cast("bigint")


def _total_words(lines: Column) -> Column:
    return F.aggregate(
        lines, F.lit(0).cast("bigint"), lambda total, line: total + line.n_words
    )


def _count_repeated_words(text: str) -> int:
    words = text.encode().split()
    windows = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW_WORDS))))
    occurrences = Counter(windows)
    if len(occurrences) == len(windows):
        return 0
    n_covered = covered_end = 0
    for start, window in enumerate(windows):
        if occurrences[window] > 1:
            n_covered += start + REPEAT_WINDOW_WORDS - max(start, covered_end)
            covered_end = start + REPEAT_WINDOW_WORDS
    return n_covered
