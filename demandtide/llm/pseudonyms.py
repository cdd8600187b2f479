"""Replace PII with keyed, format-preserving pseudonyms, using only built-in Spark functions.

Formats are applied in order. Each masks the values that pass its validation and leaves the rest to later formats,
so an invalid match for one format never hides a valid value of another, and no value is truncated by an adjacent one.
All values are then permuted by a single Feistel network and substituted for their masks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.functions.evaluation import evaluate_once, let
from demandtide.llm.documents import unique_column_name, with_struct_fields
from demandtide.llm.feistel import permute
from demandtide.llm.personal_formats import FORMATS, PiiFormat, replace_matches

# A match must not be part of a longer word or dotted number, such as a version.
# It may be followed directly by a time of day or a phone extension.
LEFT_BOUNDARY_PATTERN = r"(?<![A-Za-z0-9])(?<![0-9]\.)"
RIGHT_BOUNDARY_PATTERN = r"(?:(?![A-Za-z0-9]|\.[0-9])|(?=(?:T|x|ext\.? ?)[0-9]))"

# Each format's mask is one of these 32 Unicode noncharacters, which are reserved for internal use.
MASK_CHARS = [chr(code) for code in range(0xFDD0, 0xFDF0)]

_MATCHES_SCHEMA = "array<struct<kind: string, old: string, places: array<struct<digit: int, low: int, radix: int>>>>"


def pseudonymize(
    docs: DataFrame,
    key: str,
    *,
    formats: Sequence[PiiFormat] = FORMATS,
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize valid card numbers, IBANs, SSNs, phone numbers, IPv4 addresses, emails and dates in ``text``.

    A pseudonym is a valid value of the same format and depends only on the original value and ``key``. Equal
    values therefore stay linkable across documents and runs, distinct values stay distinct, and ``restore`` with
    the same key recovers the originals. Values that fail validation, such as a bad check digit or 30 February,
    are left unchanged. Adds ``pseudonyms`` (the ``kind`` and new ``value`` of each) and ``n_replaced``.

    Restoring rescans the text, so it is incorrect when a pseudonym and its surrounding text happen to match an
    earlier format. For example, the end of a phone number followed by two years can form a valid card number.

    Null or empty text is unchanged and has no pseudonyms. Rows are processed independently and never
    truncated, so duplicate rows get the same result and no shuffle is needed.
    Existing columns with an output column's name are overwritten, and empty input gives empty output.

    The query plan contains a digest of the key that can reverse the pseudonyms, so secure Spark's event logs too.
    """
    if not key:
        raise ValueError("the key must not be empty")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    masks = MASK_CHARS[: len(formats)]

    def build_pseudonym(match: Column) -> Column:
        def format_value(permuted: Column) -> Column:
            kinds = dict.fromkeys(fmt.kind for fmt in formats)
            return F.coalesce(
                *(
                    F.when(match.kind == kind.name, kind.written(match.old, permuted))
                    for kind in kinds
                ),
                match.old,
            )

        value = let(
            permute(match.places, key_digest, match.kind, inverse=restore), format_value
        )
        return F.struct(match.kind.alias("kind"), value.alias("value"))

    # Prefilter: every format contains a digit or an at sign, and most prose has neither.
    candidate_text = F.when(F.col("text").rlike("[0-9@]"), F.col("text")).otherwise("")
    state_col = unique_column_name(docs, "search")
    state = F.struct(
        candidate_text.alias("masked"), F.array().cast(_MATCHES_SCHEMA).alias("found")
    )
    for fmt, mask in zip(formats, masks, strict=True):
        docs = docs.withColumn(state_col, evaluate_once(state))
        state = _mask_format_matches(F.col(state_col), fmt, mask)
    docs = docs.withColumn(state_col, evaluate_once(state))
    state = F.col(state_col)
    return with_struct_fields(
        docs,
        _replace_masks(state.masked, masks, F.transform(state.found, build_pseudonym)),
    ).drop(state_col)


def _mask_format_matches(state: Column, fmt: PiiFormat, mask: str) -> Column:
    """Mask the valid matches of one format in the text and append them to ``found``.

    A mask character already present in the text is recorded as a match with a null kind and maps to itself.
    """
    pattern = f"{LEFT_BOUNDARY_PATTERN}(?:{fmt.pattern}){RIGHT_BOUNDARY_PATTERN}|{mask}"

    def parse_part(original: Column) -> Column:
        kind, digits = (
            F.when(original != mask, value)
            for value in (fmt.kind.name, fmt.kind.places(original))
        )
        return F.struct(
            kind.alias("kind"), original.alias("old"), digits.alias("places")
        )

    def should_mask(part: Column) -> Column:
        return part.kind.isNull() | F.forall(part.places, F.isnotnull)

    def mask_parts(parts: Column) -> Column:
        return F.array_join(
            F.transform(
                parts, lambda part: F.when(should_mask(part), mask).otherwise(part.old)
            ),
            "",
        )

    def update_state(matches: Column) -> Column:
        masked = replace_matches(
            state.masked, pattern, F.transform(matches, mask_parts)
        ).alias("masked")
        found = F.concat(state.found, F.filter(F.flatten(matches), should_mask)).alias(
            "found"
        )
        return F.when(F.size(matches) > 0, F.struct(masked, found)).otherwise(state)

    matches = F.regexp_extract_all(state.masked, F.lit(pattern), 0)
    return let(
        F.transform(matches, lambda match: F.transform(fmt.parts(match), parse_part)),
        update_state,
    )


def _replace_masks(masked: Column, masks: Sequence[str], pseudonyms: Column) -> Column:
    """Replace the masks with their pseudonyms and return a struct of the output columns.

    ``pseudonyms`` is ordered by mask, so sorting the text's masks the same way gives each pseudonym's position.
    """
    mask_pattern = f"[{''.join(masks)}]"

    def build_result(replacements: Column) -> Column:
        valid = F.filter(replacements, lambda replacement: replacement.kind.isNotNull())
        text = F.when(
            F.size(valid) > 0,
            replace_matches(masked, mask_pattern, replacements["value"]),
        ).otherwise(F.col("text"))
        return F.struct(
            text.alias("text"),
            valid.alias("pseudonyms"),
            F.size(valid).cast("bigint").alias("n_replaced"),
        )

    text_masks = F.regexp_extract_all(masked, F.lit(mask_pattern), 0)
    positions = F.sort_array(
        F.transform(text_masks, lambda mask, pos: F.struct(mask, pos.alias("place")))
    )["place"]
    indexed_pseudonyms = F.zip_with(
        positions,
        pseudonyms,
        lambda pos, pseudonym: F.struct(pos, pseudonym.alias("one")),
    )
    return let(F.sort_array(indexed_pseudonyms)["one"], build_result)
