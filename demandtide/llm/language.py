"""Language identification with hyperdimensional profiles, based on Joshi, Halseth and Kanerva (2016).

Each letter maps to a fixed random vector of +1 and -1. An n-gram is the product of its letter vectors,
each rotated by its position, and a text is the sum of its n-grams. A language's prototype is the sum of
its texts, and a text is assigned to the prototype with the highest cosine similarity.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.draws import DEFAULT_SEED
from demandtide.llm.documents import text_or_empty, with_struct_fields

UNDETERMINED = "und"

# Maximum number of characters, texts and distinct n-grams encoded at a time, to bound task memory.
BLOCK_CHARACTERS = 1 << 19
BLOCK_TEXTS = 128
BLOCK_GRAMS = 1024

# Default size limit for the broadcast prototypes, enough for 16,384 languages.
BROADCAST_BYTES = 256 << 20

_SPACE = ord(" ")
_GRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as vectors, ignoring case and collapsing each run of non-letters to a single space."""

    dimensions: int = 2048
    gram_length: int = 3
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.dimensions % 8 or not 0 < self.gram_length <= self.dimensions // 8:
            raise ValueError(
                "dimensions must be a multiple of 8, and at least 8 for each letter of an n-gram"
            )

    def bundle(self, texts: Sequence[str], group_ids: Sequence[int]) -> np.ndarray:
        """Sum the n-gram vectors of the texts by zero-based group id."""
        letters, gram_groups = self._letters(texts, group_ids)
        sums = np.zeros((max(group_ids) + 1, self.dimensions), np.int64)
        for start in range(0, len(letters) - self.gram_length + 1, BLOCK_CHARACTERS):
            block = letters[start : start + BLOCK_CHARACTERS + self.gram_length - 1]
            self._add_grams(
                sums,
                np.lib.stride_tricks.sliding_window_view(block, self.gram_length),
                gram_groups[start:],
            )
        return sums

    def gram_bits(self, grams: np.ndarray) -> np.ndarray:
        """Encode n-grams (rows of code points) as bit vectors. A set bit represents -1, so multiplication is XOR."""
        alphabet, letter_indices = np.unique(grams, return_inverse=True)
        n_bytes = self.dimensions // 8
        random_bytes = b"".join(
            hashlib.shake_128(f"{self.seed}:{code}".encode()).digest(n_bytes)
            for code in alphabet
        )
        letter_vectors = np.frombuffer(random_bytes, np.uint8).reshape(
            len(alphabet), -1
        )
        packed_vectors = np.zeros((len(grams), n_bytes), np.uint8)
        for position in range(self.gram_length):
            packed_vectors ^= np.roll(letter_vectors, position, axis=1)[
                letter_indices[:, position]
            ]
        return np.unpackbits(packed_vectors, axis=1)

    def _letters(
        self, texts: Sequence[str], group_ids: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized texts as concatenated code points, and the group of the n-gram starting at each (-1 if none)."""
        padded = [f" {text.lower()} " for text in texts]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        code_map = np.full(codes.max() + 1, _SPACE, np.uint32)
        alphabet = [code for code in pd.unique(codes) if chr(code).isalpha()]
        code_map[alphabet] = alphabet
        codes, text_ids = code_map[codes], np.repeat(
            np.arange(len(texts), dtype=np.int32), list(map(len, padded))
        )
        keep_mask = (codes != _SPACE) | np.r_[
            True, (codes[:-1] != _SPACE) | (text_ids[1:] != text_ids[:-1])
        ]
        codes, text_ids = codes[keep_mask], text_ids[keep_mask]
        end_text_ids = np.r_[text_ids, np.full(self.gram_length, -1, np.int32)][
            self.gram_length - 1 : -1
        ]
        return codes, np.where(
            end_text_ids == text_ids, np.asarray(group_ids, np.int32)[text_ids], -1
        )

    def _add_grams(
        self, sums: np.ndarray, windows: np.ndarray, gram_groups: np.ndarray
    ) -> None:
        """Add n-gram vectors to ``sums``, encoding each distinct n-gram once and multiplying by its per-group counts."""
        hashes = np.zeros(len(windows), np.uint64)
        for position in range(self.gram_length):
            hashes = hashes * _GRAM_HASH_BASE + windows[:, position]
        starts = np.flatnonzero(gram_groups[: len(windows)] >= 0)
        gram_ids, distinct_hashes = pd.factorize(hashes[starts])
        start_by_gram = np.empty(len(distinct_hashes), np.int64)
        start_by_gram[gram_ids] = starts
        pair_keys, counts = np.unique(
            (gram_ids * len(sums) + gram_groups[starts]).astype(np.int32),
            return_counts=True,
        )
        grams, groups = np.divmod(pair_keys, len(sums))
        for offset in range(0, len(distinct_hashes), BLOCK_GRAMS):
            block = slice(*np.searchsorted(grams, (offset, offset + BLOCK_GRAMS)))
            bits = self.gram_bits(windows[start_by_gram[offset : offset + BLOCK_GRAMS]])
            block_groups, rows = np.unique(groups[block], return_inverse=True)
            weights = np.zeros((len(block_groups), len(bits)), np.float32)
            weights[rows, grams[block] - offset] = counts[block]
            n_negative = weights @ bits.astype(np.float32)
            sums[block_groups] += (
                weights.sum(axis=1, keepdims=True) - 2 * n_negative
            ).astype(np.int64)


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, sorted by language name. Can be saved with a ``ModelStore``."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        encoder: Encoder = Encoder(),
        *,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> LanguageProfiles:
        """Sum the text vectors per ``lang``. Rows with no label or no letters are ignored; duplicate rows all count.

        Each task emits one partial sum per language. The sums are integers, so they don't depend on
        partitioning. The prototypes are broadcast, so a ``ValueError`` is raised if they exceed ``broadcast_bytes``.
        """

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(int)
            for batch in batches:
                for offset in range(0, len(batch), BLOCK_TEXTS):
                    block = batch.slice(offset, BLOCK_TEXTS)
                    labels = block["lang"].dictionary_encode()
                    vectors = encoder.bundle(
                        block["text"].to_pylist(), labels.indices.to_pylist()
                    )
                    for lang, vector in zip(labels.dictionary.to_pylist(), vectors):
                        sums[lang] += vector
            for lang, vector in sums.items():
                if vector.any():
                    yield pa.record_batch({"lang": [lang], "vector": [vector]})

        max_languages = broadcast_bytes // (8 * encoder.dimensions)
        examples = labelled_docs.select(
            F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
        ).dropna()
        rows = (
            examples.mapInArrow(
                compute_partial_sums, "lang string, vector array<bigint>"
            )
            .select("lang", F.posexplode("vector").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(
                F.sort_array(F.collect_list(F.struct("dimension", "value")))[
                    "value"
                ].alias("vector")
            )
            .orderBy("lang")
            .take(max_languages + 1)
        )
        if len(rows) > max_languages:
            raise ValueError(
                f"the rows have more than {max_languages} languages; raise broadcast_bytes"
            )
        prototypes = np.array([row.vector for row in rows], np.float64).reshape(
            len(rows), encoder.dimensions
        )
        return cls(encoder, tuple(row.lang for row in rows), prototypes)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` (the nearest prototype's language) and ``score`` (cosine similarity, clipped at 0).

        Only ``text`` is read, without truncation. Ties are broken by language name. The result is ``und`` with
        score 0 if the text is null or has no letters, or if the model has no languages. Rows are scored
        independently, so duplicate rows get the same result and no shuffle is needed.
        Output columns overwrite input columns of the same name, and empty input gives empty output.
        """
        broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
            (self.languages, _normalize_rows(self.prototypes))
        )
        encoder = self.encoder

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            (languages, prototypes), predictions = broadcast_profiles.value, []
            for offset in range(0, len(texts), BLOCK_TEXTS):
                block = texts.slice(offset, BLOCK_TEXTS).to_pylist()
                for text, vector in zip(
                    block, _normalize_rows(encoder.bundle(block, range(len(block))))
                ):
                    if languages and any(map(str.isalpha, text)):
                        cosines = prototypes @ vector
                        predictions.append(
                            (
                                languages[cosines.argmax()],
                                min(max(cosines.max(), 0.0), 1.0),
                            )
                        )
                    else:
                        predictions.append((UNDETERMINED, 0.0))
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        return with_struct_fields(
            docs, predict_language(F.make_valid_utf8(text_or_empty()))
        )

    def write(self, folder: str) -> dict[str, Any]:
        return {
            "encoder": asdict(self.encoder),
            "languages": self.languages,
            "prototypes": self.prototypes.tolist(),
        }

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, metadata: dict[str, Any]
    ) -> LanguageProfiles:
        encoder = Encoder(**metadata["encoder"])
        return cls(
            encoder,
            tuple(metadata["languages"]),
            np.reshape(metadata["prototypes"], (-1, encoder.dimensions)),
        )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
