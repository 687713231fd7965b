"""Encode text as token ids using a pretrained tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from gameshelf.llm.arrays import (
    build_byte_table,
    get_bytes_and_offsets,
    build_list_array,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

_ENCODE_BATCH_SIZE = 2048
# The pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Short words of Latin, Greek or Cyrillic characters, whose Unicode character classes have been stable for years.
_PLAIN_WORD_PATTERN = r"\A[\x00-\x{52F}]{1,64}\z"
_SEPARATOR = "\uffff"
# First bytes of UTF-8 characters that cannot be whitespace: printable ASCII, and all lead bytes but C2, E1, E2, E3.
_STARTS_WORD = build_byte_table(
    {1: bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])}
).astype(bool)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer wrapper that produces identical ids, with a fast path for plain byte-level BPE.

    Plain BPE never merges across word boundaries, so each distinct word in a batch is encoded once. Most words use
    ``merges``, a faster ``tiktoken`` encoding of the same vocabulary. Other tokenizers encode whole texts.
    """

    tokenizer: Tokenizer
    merges: Encoding | None

    @classmethod
    def from_file(cls, path: str | None = None) -> "Encoder":
        """Load a tokenizer from a local file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        tokenizer = Tokenizer.from_file(
            str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(
            tokenizer,
            (
                _to_tiktoken_encoding(tokenizer)
                if _is_plain_bpe(json.loads(tokenizer.to_str()))
                else None
            ),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed as little-endian uint32 values. No special tokens are added."""
        if self.merges is None:
            return self._tokenized(texts).cast(pa.binary())
        data, offsets = get_bytes_and_offsets(texts)
        added_token_pattern = [
            re.escape(token.content)
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        added_token_pattern = "|".join(added_token_pattern or [_SEPARATOR])
        boundaries = _find_word_boundaries(data, offsets, added_token_pattern)
        words = _array_from_buffers(
            pa.large_string(), data, boundaries
        ).dictionary_encode()

        distinct_words = words.dictionary
        matches = pc.match_substring_regex
        is_plain = pc.and_not(
            matches(distinct_words, _PLAIN_WORD_PATTERN),
            matches(distinct_words, added_token_pattern),
        ).to_numpy(zero_copy_only=False)
        encoded = [
            self._merged(distinct_words.filter(is_plain)),
            self._tokenized(distinct_words.filter(~is_plain)),
        ]
        encoded_idx = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        ids, word_offsets = get_bytes_and_offsets(
            pa.concat_arrays(encoded).take(encoded_idx).take(words.indices)
        )
        return _array_from_buffers(
            pa.large_binary(), ids, word_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.binary())

    def _merged(self, words: pa.Array) -> pa.Array:
        joined = pc.binary_join(
            build_list_array(np.array([0, len(words)]), words.cast(pa.string())),
            _SEPARATOR,
        )[0].as_py()
        ids = self.merges.encode_to_numpy(
            joined + _SEPARATOR, allowed_special="all"
        ).astype("<u4")
        is_separator = ids == self.merges.max_token_value
        ends = np.flatnonzero(is_separator)[: len(words)] - np.arange(len(words))
        return _array_from_buffers(
            pa.large_binary(), ids[~is_separator], np.append(0, ends) * ID_BYTES
        )

    def _tokenized(self, texts: pa.Array) -> pa.Array:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        batches = (
            texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        encodings = (
            self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [
                np.array(encoding.ids, "<u4").tobytes()
                for batch in encodings
                for encoding in batch
            ],
            "large_binary",
        )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, added_token_pattern: str
) -> np.ndarray:
    """Return byte offsets that no token crosses: before a word's leading space, after its letters, and at line ends."""
    is_letter = (data | 0x20) - ord("a") < 26
    is_printable = data - ord("!") < 94
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (
        data[1:] < 0x80
    ) | is_printable[:-1] & (data[1:] == ord("\n"))
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[_STARTS_WORD[data[spaces + 1]]]] = True
    for match in re.finditer(added_token_pattern.encode(), data):
        is_boundary[max(match.start() - 1, 0) : match.end()] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_bpe(config: dict) -> bool:
    """Return whether a tokenizer is byte-level BPE with no extra processing and with token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        return False
    unsupported_options = [config["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported_options += [
        model[option]
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    ]
    merged_ids = [model["vocab"].get("".join(pair)) for pair in model["merges"]]
    return not any(unsupported_options) and merged_ids == list(
        range(256, 256 + len(merged_ids))
    )


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> Encoding:
    # A byte-level vocabulary stores visible bytes as is and maps the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    return Encoding(
        "merges",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: len(ranks)},
    )


def _array_from_buffers(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
