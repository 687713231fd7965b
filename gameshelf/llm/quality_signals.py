"""Text quality signals: metrics for the labelling functions and hashed features for the classifier."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from gameshelf.llm.arrays import (
    build_byte_table,
    get_bytes_and_offsets,
    mix64,
    offsets_to_row_indices,
    find_sorted_indices,
    hash_spans,
)
from gameshelf.llm.words import word_spans

DIMENSIONS = 1 << 11

# Default lexicon of common English abusive words.
ABUSIVE_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "brainless",
    "clown",
    "cretin",
    "despicable",
    "disgusting",
    "dumb",
    "dumbass",
    "fool",
    "idiot",
    "idiotic",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "moronic",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)

_LOWER, _UPPER, _FOREIGN, _DIGIT, _PUNCTUATION, _SYMBOL = (1 << bit for bit in range(6))
_LETTER = _LOWER | _UPPER | _FOREIGN
_BYTE_CLASSES = build_byte_table(
    {
        0: bytes(range(ord(" ") + 1)),
        _LOWER: bytes(range(ord("a"), ord("z") + 1)),
        _UPPER: bytes(range(ord("A"), ord("Z") + 1)),
        _FOREIGN: bytes(range(0x80, 0x100)),
        _DIGIT: b"0123456789",
        _PUNCTUATION: b".,;:!?'\"()-",
    },
    default=_SYMBOL,
)
_DOUBLED_MARK = 1 << 6
_ECHO = 1 << 7
_SHAPES = 1 << 8
_BIN_EDGES = np.array([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.5, 2.5, 5, 10])
_BIN_FEATURE_VALUE = 0.25
_WORDS_PER_TOLERATED_HIT = 1_000


class Signals:
    """Quality signals for a batch of texts: ``measures``, each with one value per text, and hashed ``features``."""

    def __init__(self, texts: pa.Array, abusive_words: Sequence[str]):
        data, offsets = get_bytes_and_offsets(texts)
        starts, ends, offsets = word_spans(data, offsets)
        self._owner = offsets_to_row_indices(offsets)
        self._texts = len(texts)
        self._n_words = np.diff(offsets)
        self.has_words = self._n_words > 0

        classes = _BYTE_CLASSES.take(data)
        has_multiple_bytes = ends - starts > 1
        ends_in_punct = has_multiple_bytes & (
            classes[ends - 1] & (_PUNCTUATION | _SYMBOL) > 0
        )
        # Normalise words before hashing: fold ASCII case and strip one trailing punctuation mark or symbol.
        self._words = hash_spans(
            data | (classes & _UPPER) << 4, starts, ends - ends_in_punct
        )
        repeats_previous = (self._words == np.roll(self._words, 1)) & (
            np.arange(len(starts)) > offsets[self._owner]
        )
        has_double_punct = (
            ends_in_punct
            & (data[ends - 1] == data[ends - 2])
            & (data[ends - 1] != ord("."))
        )
        shapes = (
            np.bitwise_or.reduceat(classes, starts)
            + has_double_punct * _DOUBLED_MARK
            + repeats_previous * _ECHO
        )
        self._shape_shares = self._shares(shapes, _SHAPES)
        self.measures = self._form() | self._variety() | self._abuse(abusive_words)

    def features(self) -> np.ndarray:
        """Return one hashed feature vector per text, built from its words, word shapes and thresholded metrics."""
        matrix = self._shares((self._words % DIMENSIONS).view(np.int64), DIMENSIONS)
        bin_indicators = (
            np.column_stack(list(self.measures.values()))[:, :, None] >= _BIN_EDGES
        )
        extra_features = np.hstack(
            [
                self._shape_shares,
                _BIN_FEATURE_VALUE * bin_indicators.reshape(self._texts, -1),
            ]
        )
        row_indices, feature_indices = np.nonzero(extra_features)
        np.add.at(
            matrix,
            (row_indices, mix64(feature_indices) % DIMENSIONS),
            extra_features[row_indices, feature_indices],
        )
        return matrix

    def _shares(self, values: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(
            self._owner * n_bins + values, minlength=self._texts * n_bins
        ).reshape(-1, n_bins)
        return (
            counts.astype(np.float32)
            / np.maximum(self._n_words, 1, dtype=np.float32)[:, None]
        )

    def _form(self) -> dict[str, np.ndarray]:
        shape = np.arange(_SHAPES)
        shape_masks = {
            "symbols": shape & _SYMBOL > 0,
            "letterless": shape & (_LETTER | _DIGIT) == 0,
            "shouting": shape & (_LOWER | _UPPER) == _UPPER,
            "doubled_marks": shape & _DOUBLED_MARK > 0,
            "echoes": shape & _ECHO > 0,
            "unlike_prose": (shape & (_LOWER | _FOREIGN) == 0)
            | (shape & ~(_LETTER | _PUNCTUATION) > 0),
        }
        return {name: self._shape_shares @ mask for name, mask in shape_masks.items()}

    def _variety(self) -> dict[str, np.ndarray]:
        bigrams = mix64(self._words)[:-1] + self._words[1:]
        in_same_text = self._owner[:-1] == self._owner[1:]
        n_bigrams = np.maximum(self._n_words - 1, 0)
        n_repeated = n_bigrams - self._distinct(
            bigrams[in_same_text], self._owner[1:][in_same_text]
        )
        return {
            "repeated_pairs": n_repeated / np.maximum(n_bigrams, 1),
            # Vocabulary grows as a power of length (Heaps' law), so the exponent is comparable across text sizes.
            "monotony": 1
            - np.log(self._distinct(self._words, self._owner) + 2)
            / np.log(self._n_words + 2),
        }

    def _abuse(self, abusive_words: Sequence[str]) -> dict[str, np.ndarray]:
        data, offsets = get_bytes_and_offsets(pa.array(abusive_words, pa.string()))
        lexicon_hashes = np.sort(hash_spans(data, offsets[:-1], offsets[1:]))
        is_abusive = find_sorted_indices(lexicon_hashes, self._words) < len(
            lexicon_hashes
        )
        n_hits = np.bincount(self._owner[is_abusive], minlength=self._texts)
        # Tolerate one lexicon match, or a few in a long text, since the usage may be benign.
        n_tolerated = self._n_words // _WORDS_PER_TOLERATED_HIT
        return {
            "abusive_words": n_hits - n_tolerated,
            "distinct_abuse": self._distinct(
                self._words[is_abusive], self._owner[is_abusive]
            ),
            "abuse_per_100": 100 * (n_hits - 1) / np.maximum(self._n_words, 1),
        }

    def _distinct(self, hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        keys = np.sort(row_indices << 47 | (hashes >> 17).view(np.int64))
        return np.bincount(
            keys[np.diff(keys, prepend=-1) != 0] >> 47, minlength=self._texts
        )
