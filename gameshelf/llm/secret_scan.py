"""Detect credentials in text with regex patterns, plus a trained tagger for secrets that patterns cannot express.

The tagger is a linear-chain conditional random field (CRF) that gives every token a BIO (begin, inside, outside)
label. It finds the exact spans of values assigned to secret-like names, bearer and vendor tokens, passwords in
connection strings and private key bodies. Each text is scanned within its partition, so there is no shuffle.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gameshelf.llm.arrays import runs, make_text_udf
from gameshelf.llm.columns import to_valid_text
from gameshelf.llm.crf import LinearChainCRF
from gameshelf.llm.secret_examples import Example, generate_synthetic_examples
from gameshelf.llm.secret_features import Affixes, Tokens, extract_token_features

OUTSIDE, BEGIN, INSIDE = range(3)
TAGGED_KIND = "tagged"
TRAINING_EXAMPLES = 3_000

# Secret kind -> (regex, minimum capture group length). The reported span covers the whole match.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_KINDS = (*PATTERNS, TAGGED_KIND)
_L2_PENALTY = 0.1

Span = tuple[int, int, int]


@dataclass(frozen=True)
class SecretTagger:
    """A sequence tagger for secrets: an affix vocabulary and the CRF trained with it."""

    affixes: Affixes
    field: LinearChainCRF

    @classmethod
    def fit(
        cls, examples: Iterable[Example], max_examples: int = TRAINING_EXAMPLES
    ) -> "SecretTagger":
        """Train on the first ``max_examples`` labelled texts. Tokens overlapping a secret's span count as part of it."""
        examples = list(islice(examples, max_examples))
        tokens = Tokens(pa.array([example.text for example in examples], pa.string()))
        labels = np.full(len(tokens.starts), OUTSIDE)
        for example, offset in zip(examples, tokens.text_offsets[:-1], strict=True):
            for span in example.spans:
                start, end = (
                    offset + len(example.text[:position].encode()) for position in span
                )
                span_labels = labels[
                    np.searchsorted(tokens.ends, start, "right") : np.searchsorted(
                        tokens.starts, end
                    )
                ]
                span_labels[:1], span_labels[1:] = BEGIN, INSIDE
        affixes = Affixes.common_in(tokens)
        features, num_features = extract_token_features(
            tokens, [example.path for example in examples], affixes
        )
        return cls(
            affixes,
            LinearChainCRF.fit(
                np.stack(features),
                labels,
                tokens.offsets,
                (num_features, 3),
                _L2_PENALTY,
            ),
        )

    def spans(self, texts: pa.Array, paths: Sequence[str | None]) -> Iterator[Span]:
        """Return (text index, start, end) for each tagged secret, with positions in code points."""
        tokens = Tokens(texts)
        labels = self.field.decode(
            extract_token_features(tokens, paths, self.affixes)[0], tokens.offsets
        )
        start_tokens, end_tokens = runs(
            labels != OUTSIDE,
            np.append(tokens.offsets, np.flatnonzero(labels == BEGIN)),
        )
        text_idx = np.searchsorted(tokens.offsets, start_tokens, "right") - 1
        byte_offsets = np.stack(
            [
                tokens.text_offsets[text_idx],
                tokens.starts[start_tokens],
                tokens.ends[end_tokens - 1],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            np.flatnonzero(tokens.data & 0xC0 == 0x80), byte_offsets
        )
        return zip(
            text_idx.tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
            strict=True,
        )


@cache
def default_tagger() -> SecretTagger:
    """Return a cached tagger trained on synthetic examples. The first call takes a few seconds."""
    return SecretTagger.fit(generate_synthetic_examples(TRAINING_EXAMPLES))


def find_secret_spans(
    text: Column | str,
    path: Column | str | None = None,
    tagger: SecretTagger | None = None,
) -> Column:
    """Return the secrets in a full text as an array of (``kind``, ``start``, ``end``). ``path`` is its file path.

    Positions are zero-based code point offsets and ends are exclusive. Spans are sorted by start, with ties broken
    by kind: ``PATTERNS`` order, then ``tagged``. Only spans of different kinds can overlap. A match whose capture
    group is too short is discarded entirely. A null or empty text has no spans, and a null path is treated as prose.
    The result depends only on the text and path columns, so duplicate rows get identical results.
    """
    tagger = tagger or default_tagger()

    def scan_batch(
        texts: pa.Array, paths: pa.Array
    ) -> list[list[tuple[str, int, int]]]:
        spans_by_kind = [
            *(_find_matches(texts, *rule) for rule in PATTERNS.values()),
            tagger.spans(texts, paths.to_pylist()),
        ]
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, spans in zip(_KINDS, spans_by_kind, strict=True):
            for row, start, end in spans:
                spans_by_row[row].append((kind, start, end))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    path_col = F.lit(None).cast("string") if path is None else path
    return make_text_udf(
        scan_batch, "array<struct<kind: string, start: int, end: int>>"
    )(to_valid_text(text), path_col)


def _find_matches(texts: pa.Array, pattern: str, min_length: int) -> Iterator[Span]:
    # Prefilter with Arrow: its regex engine is much faster than Python's, but only reports whether a row matches.
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
        yield from (
            (row, *match.span()) for match in matches if len(match[1]) >= min_length
        )
