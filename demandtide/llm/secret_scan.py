"""Detect credentials using known signatures and sliding-window entropy over candidate strings."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.llm.documents import map_texts, with_struct_fields

# (kind, start, end, entropy). Entropy is the maximum over windows in bits per character, or None for signature matches.
Span = tuple[str, int, int, float | None]

# Below this length, entropy can't distinguish keys from ordinary words and codes.
MIN_KEY_LENGTH = 16


@dataclass(frozen=True)
class Signature:
    """A known secret pattern. Its last group (or the whole match, if none) needs at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet and its detection thresholds.

    A run of its characters is flagged as a secret if it has a character from each of ``parts``, which rules out
    words and plain numbers, and some ``window`` has an entropy of at least ``min_bits`` per character. A shorter
    run of at least ``MIN_KEY_LENGTH`` characters is treated as one window. If ``spells_words`` is set, the window
    must also look more like random letters than natural language.
    """

    kind: str
    characters: str
    parts: tuple[str, ...]
    window: int
    min_bits: float
    spells_words: bool = False

    @property
    def shortest(self) -> int:
        return min(self.window, MIN_KEY_LENGTH)

    def bar(self, width: int) -> float:
        """Return the entropy threshold: ``min_bits`` scaled to the maximum entropy of a window of this width."""
        return (
            self.min_bits
            if width == self.window
            else self.min_bits * math.log(width, self.window)
        )


SIGNATURES = (
    Signature(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Signature("access", "AKIA[A-Z0-9]+", 20),
    Signature("hex", "[0-9a-f]{24,}", 24),
)

# Broadest class first. Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64",
        "A-Za-z0-9+/_\\-",
        ("A-Z", "a-z", "0-9"),
        window=24,
        min_bits=4.0,
    ),
    CharacterClass("entropy_upper", "A-Z0-9", ("G-Z", "0-9"), window=20, min_bits=3.5),
    CharacterClass("entropy_lower", "a-z0-9", ("g-z", "0-9"), window=24, min_bits=3.75),
    CharacterClass(
        "entropy_hex", "0-9A-Fa-f", ("A-Fa-f", "0-9"), window=16, min_bits=2.8
    ),
    CharacterClass(
        "entropy_letters",
        "A-Za-z+/_\\-",
        ("A-Za-z",),
        window=24,
        min_bits=3.45,
        spells_words=True,
    ),
)

# Approximate frequencies of a-z per thousand letters of Western European text, and the fraction of uppercase letters
# in an identifier such as "ProxyFactoryBean".
LETTER_FREQUENCIES_PER_MILLE = (
    85,
    15,
    34,
    45,
    145,
    14,
    19,
    29,
    70,
    4,
    6,
    45,
    28,
    73,
    61,
    20,
    6,
    66,
    74,
    68,
    40,
    12,
    11,
    2,
    8,
    5,
)
UPPERCASE_FRACTION = 0.15

# Minimum log-likelihood ratio (random letters vs. natural language), in bits, for a window to count as random.
RANDOMNESS_THRESHOLD_BITS = 6

_LETTER_BITS = {
    letter: math.log2(1000 / 26 / n)
    for letter, n in zip(string.ascii_letters, 2 * LETTER_FREQUENCIES_PER_MILLE)
}

# Strings that look random but are not secret: UUIDs, integrity digests, placeholders and alphabet sequences.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"\bsha(1|256|384|512)-[A-Za-z0-9+/]{27,86}",
    r"(?i)^(?=.*(example|placeholder|changeme)).{1,80}$",
    r"(?i)abcdefghijklmnopqrstuvwxyz|0123456789(abcdef)?",
)

REDACTED = "[SECRET]"


def find_secrets(
    docs: DataFrame,
    *,
    signatures: Sequence[Signature] = SIGNATURES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, the spans containing credentials, and ``redacted_text``, with those spans replaced.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` (zero-based code point offsets), plus an
    ``entropy`` if the entropy scan detected it. Spans are ordered by start and then by kind, signatures first.
    Spans of different kinds may overlap. ``allow_list`` matches are excluded from the entropy scan, but never
    from signature matching.

    Null or empty text is unchanged and has no spans. Each row is scanned independently, in full and in
    linear time, so duplicate rows get the same result and no shuffle is needed.
    Existing columns with an output column's name are overwritten, and empty input gives empty output.
    """
    min_length = min(alphabet.shortest for alphabet in classes)
    candidate_pattern = re.compile(
        f"[{''.join(alphabet.characters for alphabet in classes)}]{{{min_length},}}"
    )

    def scan_text(text: str) -> tuple[list[Span], str | None]:
        spans = [
            span
            for signature in signatures
            for span in _find_signature_spans(text, signature)
        ]
        for match in candidate_pattern.finditer(text):
            spans += _find_entropy_spans(
                _mask_allow_listed(match[0], allow_list), match.start(), classes
            )
        spans.sort(key=lambda span: span[1])
        return spans, _redact_spans(text, spans) if spans else None

    span_type = "struct<kind: string, start: int, end: int, entropy: double>"
    scanned = with_struct_fields(
        docs,
        map_texts(
            scan_text, f"struct<secrets: array<{span_type}>, redacted_text: string>"
        ),
    )
    return scanned.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def window_entropies(text: str, width: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over ``text``.

    The entropy is log2(width) - sum(n * log2(n)) / width over the character counts n. Each step changes
    two counts, so only two terms of the sum need updating.
    """
    terms = [n * math.log2(max(n, 1)) for n in range(width + 1)]
    counts, total = Counter(), 0.0
    for end, incoming in enumerate(text, 1):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if end >= width:
            yield math.log2(width) - total / width
            outgoing = text[end - width]
            total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
            counts[outgoing] -= 1


def _find_signature_spans(text: str, signature: Signature) -> Iterator[Span]:
    for match in re.finditer(signature.pattern, text):
        if len(match[match.re.groups]) >= signature.min_length:
            yield signature.kind, *match.span(), None


def _find_entropy_spans(
    candidate: str, offset: int, classes: Sequence[CharacterClass]
) -> Iterator[Span]:
    """Yield the high-entropy spans in ``candidate``, each attributed to the first character class that detects it."""
    reported = bytearray(len(candidate))
    for alphabet in classes:
        for match in re.finditer(
            f"[{alphabet.characters}]{{{alphabet.shortest},}}", candidate
        ):
            start, end = match.span()
            if all(reported[start:end]) or not all(
                re.search(f"[{part}]", match[0]) for part in alphabet.parts
            ):
                continue
            width = min(alphabet.window, end - start)
            entropies = window_entropies(match[0], width)
            if alphabet.spells_words:
                entropies = compress(entropies, _flag_random_windows(match[0], width))
            max_entropy = round(max(entropies, default=-1), 6)
            if max_entropy >= alphabet.bar(width):
                reported[start:end] = b"\1" * (end - start)
                yield alphabet.kind, offset + start, offset + end, max_entropy


def _flag_random_windows(text: str, width: int) -> Iterator[bool]:
    """Yield whether each window's letters and casing fit a random string better than natural language."""
    minority_case_bits = math.log2(0.5 / UPPERCASE_FRACTION)
    majority_case_bits = math.log2(0.5 / (1 - UPPERCASE_FRACTION))
    bits, n_upper, n_lower = 0.0, 0, 0
    for end, (incoming, outgoing) in enumerate(zip(text, " " * width + text), 1):
        bits += _LETTER_BITS.get(incoming, 0) - _LETTER_BITS.get(outgoing, 0)
        n_upper += incoming.isupper() - outgoing.isupper()
        n_lower += incoming.islower() - outgoing.islower()
        if end >= width:
            n_minority, n_majority = sorted((n_upper, n_lower))
            yield bits + (
                n_minority * minority_case_bits + n_majority * majority_case_bits
                if n_minority
                else 0
            ) >= RANDOMNESS_THRESHOLD_BITS


def _mask_allow_listed(candidate: str, allow_list: Sequence[str]) -> str:
    for pattern in allow_list:
        candidate = re.sub(pattern, lambda match: " " * len(match[0]), candidate)
    return candidate


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    segments, cursor = [], 0
    for _, start, end, _ in spans:
        if start >= cursor:
            segments += text[cursor:start], REDACTED
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]
