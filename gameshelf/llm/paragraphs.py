"""Vectorized paragraph splitting and unigram and bigram feature extraction for batches of texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gameshelf.llm.arrays import (
    build_byte_table,
    key_change_mask,
    read_uint64_be,
    get_bytes_and_offsets,
    offsets_to_row_indices,
    find_sorted_indices,
    runs,
)

_WRAPPED_LINE_LENGTH = 100
_IS_WORD_BYTE = build_byte_table(
    {1: (ascii_letters + digits).encode() + bytes(range(0x80, 0x100))}
).astype(bool)
_ENDS_SENTENCE = build_byte_table({1: b".!?"}).astype(bool)


@dataclass(frozen=True)
class Paragraphs:
    """Tokenized paragraphs for a batch of texts.

    ``words`` holds the first eight bytes of each lowercased word. ``offsets`` marks paragraph boundaries in ``words``,
    and ``text_offsets`` marks text boundaries as paragraph indices.
    """

    words: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Paragraphs":
        """Split texts at newlines, except after wrapped lines (short, containing words and not ending a sentence)."""
        data, offsets = get_bytes_and_offsets(
            pc.replace_substring(pc.ascii_lower(texts), "licenc", "licens")
        )
        starts, ends = runs(_IS_WORD_BYTE.take(data), offsets)
        words = read_uint64_be(data, starts) >> (
            64 - 8 * np.minimum(ends - starts, 8)
        ).view(np.uint64)

        newlines = np.flatnonzero(data == ord("\n"))
        line_text_ids = np.searchsorted(offsets, newlines, "right") - 1
        line_starts = np.maximum(
            np.append(0, newlines + 1)[:-1], offsets[line_text_ids]
        )
        has_words = np.searchsorted(starts, line_starts) < np.searchsorted(
            starts, newlines
        )
        last_bytes = data[newlines - 1 - (data[newlines - 1] == ord("\r"))]
        ends_paragraph = (
            ~has_words
            | _ENDS_SENTENCE[last_bytes]
            | (newlines - line_starts > _WRAPPED_LINE_LENGTH)
        )

        boundaries = np.sort(np.append(offsets, newlines[ends_paragraph] + 1))
        text_ids = np.arange(len(offsets))
        return cls(
            words,
            np.searchsorted(starts, boundaries),
            text_ids + np.searchsorted(line_text_ids[ends_paragraph], text_ids),
        )

    @classmethod
    def whole(cls, texts: Sequence[str]) -> "Paragraphs":
        """Treat each text as a single paragraph."""
        return cls.of(
            pa.array([text.replace("\n", " ") for text in texts], pa.string())
        )

    def locate(self, paragraph_index: int) -> tuple[int, int]:
        """Return the index of the text containing a paragraph, and the paragraph's index within that text."""
        text_index = (
            int(np.searchsorted(self.text_offsets, paragraph_index, "right")) - 1
        )
        return text_index, paragraph_index - int(self.text_offsets[text_index])


@dataclass(frozen=True)
class NGrams:
    """A vocabulary of unigrams (``words``) and bigrams (``pairs``), with ids assigned in that order."""

    words: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, paragraphs: Paragraphs) -> "NGrams":
        """Build a vocabulary of all unigrams and bigrams in the paragraphs."""
        words, word_ids = np.unique(paragraphs.words, return_inverse=True)
        paragraph_ids = offsets_to_row_indices(paragraphs.offsets)
        bigrams = (word_ids[:-1] * len(words) + word_ids[1:])[
            paragraph_ids[:-1] == paragraph_ids[1:]
        ]
        return cls(words, np.unique(bigrams).view(np.uint64))

    def present(self, paragraphs: Paragraphs) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of each paragraph's distinct in-vocabulary n-grams, and the per-paragraph offsets."""
        word_ids = find_sorted_indices(self.words, paragraphs.words)
        known_positions = np.flatnonzero(word_ids < len(self.words))
        word_ids = word_ids[known_positions]
        paragraph_ids = offsets_to_row_indices(paragraphs.offsets)[known_positions]
        starts = np.flatnonzero(
            (np.diff(known_positions) == 1) & (np.diff(paragraph_ids) == 0)
        )
        bigram_ids = find_sorted_indices(
            self.pairs,
            (word_ids[starts] * len(self.words) + word_ids[starts + 1]).view(np.uint64),
        )
        bigram_keys = (paragraph_ids[starts] << 32 | len(self.words) + bigram_ids)[
            bigram_ids < len(self.pairs)
        ]
        keys = np.sort(np.append(paragraph_ids << 32 | word_ids, bigram_keys))
        keys = keys[key_change_mask(keys)]
        return keys & 0xFFFFFFFF, np.searchsorted(
            keys >> 32, np.arange(len(paragraphs.offsets))
        )

    def matrix(self, paragraphs: Paragraphs) -> np.ndarray:
        """Return the output of ``present`` as a binary feature matrix with one row per paragraph."""
        ngram_ids, offsets = self.present(paragraphs)
        features = np.zeros(
            (len(offsets) - 1, len(self.words) + len(self.pairs)), np.float32
        )
        features[offsets_to_row_indices(offsets), ngram_ids] = 1
        return features
