"""Two public tokenizers that can both represent a text's raw bytes: byte-level BPE (A) and SentencePiece (B)."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from demandtide.llm.arrays import to_binary_array, distinct, joined, lengths_to_offsets

SPACE, PIECE_SPACE = ord(" "), "▁"

# A byte-level vocabulary maps these bytes to their own code points, and the rest to consecutive ones from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Pre-tokenization regex applied before BPE merges. Whitespace is matched in chunks of 1,000 characters
# so that very long runs don't overflow the regex engine's stack.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s(?:\s{1000})*\s*(?!\S)|\s+"

# Words are batched because each tokenizer call has an overhead comparable to encoding one or two words.
WORDS_PER_CALL = 64


@dataclass(frozen=True)
class TokenizerPair:
    """Tokenizers A and B, each with ``token_bytes`` and ``token_lengths`` indexed by token ID.

    ``same_bytes`` maps each A token ID to the B token ID with identical bytes, or -1. ``ends_word`` flags the
    bytes after which a space always starts a new token in both tokenizers, regardless of context.
    """

    a: Encoding
    b: SentencePieceProcessor
    token_bytes: tuple[list[bytes], list[bytes]]
    token_lengths: tuple[np.ndarray, np.ndarray]
    same_bytes: np.ndarray
    ends_word: np.ndarray

    @classmethod
    def load(
        cls, byte_level_file: str | Path, sentencepiece_file: str | Path
    ) -> TokenizerPair:
        """Load a ``tokenizers`` JSON file and a SentencePiece model. Only the calling process needs file access."""
        a, a_bytes = _load_byte_level_tokenizer(Path(byte_level_file))
        b = SentencePieceProcessor(model_proto=Path(sentencepiece_file).read_bytes())
        b_bytes = [_piece_bytes(b, token_id) for token_id in range(b.vocab_size())]
        # When a byte has both a regular piece and a byte-fallback token, B uses the regular piece.
        b_ids = {
            b_bytes[token_id]: token_id
            for token_id in sorted(range(len(b_bytes)), key=b.is_byte, reverse=True)
        }
        whitespace = [
            char.encode()
            for char in map(chr, range(sys.maxunicode))
            if char.isspace() or char == PIECE_SPACE
        ]
        bytes_before_space = (
            match
            for token in a_bytes + b_bytes
            for match in re.findall(rb"(?s).(?= )", token)
        )
        ends_word = np.ones(256, bool)
        ends_word[
            [sequence[-1] for sequence in chain(whitespace, bytes_before_space)]
        ] = False
        lengths = tuple(
            np.array([len(token) for token in tokens], np.int32)
            for tokens in (a_bytes, b_bytes)
        )
        return cls(
            a,
            b,
            (a_bytes, b_bytes),
            lengths,
            np.array([b_ids.get(token, -1) for token in a_bytes]),
            ends_word,
        )

    @property
    def n_ids(self) -> int:
        """The size of the larger vocabulary."""
        return max(map(len, self.token_bytes))

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_ids - 1).newbyteorder("<")

    def encode(self, texts: pa.Array) -> list[pa.BinaryArray]:
        """Return the A and B token IDs of each space-prefixed text, packed as ``id_type``, without special tokens.

        A text gets no IDs unless both tokenizers encode it losslessly. Each distinct word is encoded once.
        """
        words, n_words = self._words(texts)
        words = words.dictionary_encode()
        word_indices, ids_by_word = words.indices.to_numpy(), self._encode_words(
            words.dictionary
        )
        has_ids = pc.binary_length(ids_by_word[1]).to_numpy() > 0
        is_lossless = np.logical_and.reduceat(
            has_ids[word_indices], lengths_to_offsets(n_words)[:-1]
        )
        word_indices, text_starts = word_indices[
            np.repeat(is_lossless, n_words)
        ], lengths_to_offsets(n_words * is_lossless)
        return [joined(ids.take(word_indices), text_starts) for ids in ids_by_word]

    def _words(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split texts into space-prefixed words and return them with the word count per text."""
        data = np.frombuffer(
            b" ".join([b"", *(text.as_buffer() for text in texts)]), np.uint8
        )
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        starts_word = np.zeros(len(data) + 1, bool)
        starts_word[1:-1] = (data[1:] == SPACE) & self.ends_word[data[:-1]]
        # B only adds the leading space to non-empty input, so a trailing space can't be its own word.
        starts_word[text_starts[1:] - 1] = False
        starts_word[text_starts] = True
        word_starts = np.flatnonzero(starts_word)
        return to_binary_array(data, word_starts), np.diff(
            np.searchsorted(word_starts, text_starts)
        )

    def _encode_words(self, words: pa.BinaryArray) -> list[pa.BinaryArray]:
        """Return each word's A and B token IDs. A is always lossless; words that B can't round-trip get no B IDs."""
        n_bytes = pc.binary_length(words).to_numpy()
        # A text's last word may end in whitespace that would merge with the next word, so encode it separately.
        isolated = np.flatnonzero(
            ~self.ends_word[
                np.frombuffer(words.buffers()[2], np.uint8)[np.cumsum(n_bytes) - 1]
            ]
        )
        bounds = distinct(
            np.r_[0 : len(words) : WORDS_PER_CALL, isolated, isolated + 1, len(words)]
        )
        chunks = joined(words, bounds).to_pylist()
        is_lossless = np.ones(len(words), bool)

        def encode_with_b(start: int, stop: int, chunk: bytes) -> Iterable[int]:
            ids = self.b.encode(chunk[1:].decode())
            if b"".join(map(self.token_bytes[1].__getitem__, ids)) == chunk:
                return ids
            if stop - start > 1:
                return chain.from_iterable(
                    encode_with_b(i, i + 1, words[i].as_py())
                    for i in range(start, stop)
                )
            is_lossless[start] = False
            return []

        # Run one tokenizer at a time for better CPU cache locality.
        chunk_ids = (self.a.encode_ordinary(chunk.decode()) for chunk in chunks), map(
            encode_with_b, bounds, bounds[1:], chunks
        )
        flat_ids = [
            np.fromiter(chain.from_iterable(side), self.id_type) for side in chunk_ids
        ]
        packed = []
        for ids, lengths, n_encoded_bytes in zip(
            flat_ids, self.token_lengths, (n_bytes, n_bytes * is_lossless)
        ):
            packed.append(
                to_binary_array(
                    ids,
                    np.searchsorted(
                        lengths_to_offsets(lengths[ids]),
                        lengths_to_offsets(n_encoded_bytes),
                    )
                    * ids.itemsize,
                )
            )
        return packed


def _load_byte_level_tokenizer(file: Path) -> tuple[Encoding, list[bytes]]:
    """Load an encoder and each token's bytes from a JSON file. tiktoken applies the same merges five times as fast."""
    config = json.loads(file.read_bytes())
    vocab = config["model"]["vocab"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merge_ids = [
        vocab["".join(pair).replace(" ", "")]
        for pair in config["model"].get("merges", ())
    ]
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config["normalizer"]
    )
    if not is_plain_bpe or merge_ids != sorted(merge_ids):
        raise ValueError(
            f"{file} is not a plain byte-level BPE whose ids follow its merges"
        )
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    tokens = [b""] * (max(vocab.values()) + 1)
    for entry, token_id in vocab.items():
        tokens[token_id] = entry.translate(byte_decoder).encode("latin-1", "replace")
    ranks = {
        tokens[token_id]: token_id
        for token_id in chain(
            merge_ids, (vocab[entry] for entry in vocab if len(entry) == 1)
        )
    }
    return (
        Encoding(
            file.name,
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ),
        tokens,
    )


def _piece_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    return (
        bytes.fromhex(piece[3:-1])
        if model.is_byte(token_id)
        else piece.replace(PIECE_SPACE, " ").encode()
    )
