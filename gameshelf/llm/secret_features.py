"""Tokenisation and feature extraction for the secret tagger: token shape, neighbouring tokens and file type."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa

from gameshelf.llm.arrays import (
    build_byte_table,
    read_uint64_be,
    get_bytes_and_offsets,
    find_sorted_indices,
)

# File extensions for config, source code and generated checksum lists. All other files are treated as prose.
FILE_KINDS = (
    (".env", ".ini", ".cfg", ".conf", ".properties", ".toml", ".yaml", ".yml", ".json"),
    (".py", ".js", ".ts", ".java", ".go", ".rb", ".php", ".sh"),
    (".lock", ".sum", ".sha256", ".log"),
)

_LOWER, _UPPER, _DIGIT, _JOINER, _FOREIGN, _NOT_HEX, _MARK = (
    1 << bit for bit in range(7)
)
_BYTE_CLASSES = build_byte_table(
    {
        0: b" \t\r",
        _LOWER: b"abcdef",
        _LOWER | _NOT_HEX: b"ghijklmnopqrstuvwxyz",
        _UPPER: b"ABCDEF",
        _UPPER | _NOT_HEX: b"GHIJKLMNOPQRSTUVWXYZ",
        _DIGIT: b"0123456789",
        _JOINER: b"_+/-",
        _FOREIGN: bytes(range(0x80, 0x100)),
    },
    default=_MARK,
)
_LENGTH_BINS = np.searchsorted([2, 4, 6, 9, 14, 20, 32], np.arange(33), "right")
_MIXED_BINS = np.searchsorted([1, 3, 8], np.arange(9), "right")
_NUM_SHAPES = 2 * _MARK * 8 * 4
_NUM_COARSE_SHAPES = 9
_DENSITY_THRESHOLDS = (0.01, 0.08)
_MIN_OCCURRENCES = 8


class Tokens:
    """Texts split into words (may contain digits and ``_+/-``) and single symbols or newlines. Spaces only delimit."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = get_bytes_and_offsets(texts)
        classes = _BYTE_CLASSES.take(self.data)
        in_word = (classes > 0) & (classes < _MARK)
        continues_word = np.zeros(len(classes) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero((classes > 0) & ~continues_word[:-1])
        self.ends = np.flatnonzero((classes > 0) & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

        # Random strings transition to upper case, and to and from digits, far more often than natural words do.
        prev_classes = np.roll(classes, 1)
        transitions = continues_word[:-1] & (
            (classes & ~prev_classes & _UPPER > 0)
            | ((classes ^ prev_classes) & _DIGIT > 0)
        )
        transition_bins = _MIXED_BINS.take(
            np.add.reduceat(transitions, self.starts, dtype=np.int32), mode="clip"
        )
        class_masks = np.bitwise_or.reduceat(classes, self.starts)
        lengths = self.ends - self.starts
        self.is_word = class_masks < _MARK
        self.shapes = (
            class_masks.astype(int) * 8 + _LENGTH_BINS.take(lengths, mode="clip")
        ) * 4 + transition_bins
        # Two coarser shape encodings for use in feature crosses. Both are 0 for non-word tokens.
        self.looks = (1 + transition_bins + 4 * (lengths >= 20)) * self.is_word
        self.oddities = self.is_word.astype(int) + (transition_bins > 0)

        affix_lengths = np.minimum(lengths, 4)
        unused_bits = (64 - 8 * affix_lengths).view(np.uint64)
        self.prefixes = read_uint64_be(self.data, self.starts) >> unused_bits
        self.suffixes = (
            read_uint64_be(
                self.data | (classes & _UPPER) << 4, self.ends - affix_lengths
            )
            >> unused_bits
        )


@dataclass(frozen=True)
class Affixes:
    """A tagger's vocabulary of token prefixes and lower-case suffixes. Words are represented by their suffix."""

    prefixes: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def common_in(cls, tokens: Tokens) -> "Affixes":
        """Build a vocabulary of the affixes that occur often enough in ``tokens`` to train on."""
        affix_counts = (
            np.unique(values, return_counts=True)
            for values in (tokens.prefixes, tokens.suffixes)
        )
        return cls(
            *(values[counts >= _MIN_OCCURRENCES] for values, counts in affix_counts)
        )


def extract_token_features(
    tokens: Tokens, paths: Sequence[str | None], affixes: Affixes
) -> tuple[list[np.ndarray], int]:
    """Return each template's active feature index per token, and the size of the feature space."""
    token_counts = np.diff(tokens.offsets)
    token_idx = np.arange(len(tokens.starts))
    first_token_idx = np.repeat(tokens.offsets[:-1], token_counts)
    has_prev = token_idx > first_token_idx

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * has_prev

    def lead(values: np.ndarray) -> np.ndarray:
        return np.roll(values * has_prev, -1)

    def find_previous(mask: np.ndarray) -> np.ndarray:
        """Return the index of the nearest preceding token in the same text where ``mask`` is set, or -1."""
        nearest_idx = lag(np.maximum.accumulate((token_idx + 1) * mask)) - 1
        return np.where(nearest_idx >= first_token_idx, nearest_idx, -1)

    vocab_size = len(affixes.suffixes) + 2
    word_ids = find_sorted_indices(affixes.suffixes, tokens.suffixes) + 1
    prev_word_idx = find_previous(tokens.is_word)
    prev_word_ids = np.append(word_ids, 0)[prev_word_idx]
    is_assignment = (tokens.suffixes == ord("=")) | (tokens.suffixes == ord(":"))
    follows_assignment = find_previous(is_assignment) > prev_word_idx
    adjoins_prev = has_prev & (tokens.starts == np.roll(tokens.ends, 1))
    assignment_density = np.diff(
        np.searchsorted(np.flatnonzero(is_assignment), tokens.offsets)
    ) / np.maximum(token_counts, 1)
    file_context = np.array(
        [_file_kind(path) for path in paths], int
    ) * 3 + np.searchsorted(_DENSITY_THRESHOLDS, assignment_density)

    coarse_shape = (tokens.looks, _NUM_COARSE_SHAPES)
    adjoins_next = lead(adjoins_prev)
    templates = [
        [(tokens.shapes, _NUM_SHAPES)],
        [
            (
                find_sorted_indices(affixes.prefixes, tokens.prefixes),
                len(affixes.prefixes) + 1,
            ),
            coarse_shape,
        ],
        [(word_ids, vocab_size), (adjoins_prev, 2), (adjoins_next, 2)],
        [(lag(word_ids), vocab_size), (adjoins_prev, 2)],
        [(lead(word_ids), vocab_size), (adjoins_next, 2)],
        [(prev_word_ids, vocab_size), (follows_assignment, 2), (tokens.oddities, 3)],
        [
            (np.append(prev_word_ids, 0)[prev_word_idx], vocab_size),
            (tokens.oddities, 3),
        ],
        [
            (lag(tokens.looks), _NUM_COARSE_SHAPES),
            (adjoins_prev, 2),
            coarse_shape,
            (adjoins_next, 2),
            (lead(tokens.looks), _NUM_COARSE_SHAPES),
        ],
        [
            (np.repeat(file_context, token_counts), 3 * (len(FILE_KINDS) + 1)),
            (follows_assignment, 2),
            coarse_shape,
        ],
    ]
    features, n_features = [], 0
    for (feature_ids, first_cardinality), *rest in templates:
        for values, cardinality in rest:
            feature_ids = feature_ids * cardinality + values
        features.append(feature_ids + n_features)
        n_features += first_cardinality * prod(cardinality for _, cardinality in rest)
    return features, n_features


def _file_kind(path: str | None) -> int:
    return next(
        (
            kind
            for kind, extensions in enumerate(FILE_KINDS, 1)
            if (path or "").lower().endswith(extensions)
        ),
        0,
    )
