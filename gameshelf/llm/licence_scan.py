"""Detect the licence families of a text at paragraph level.

A logistic regression on word unigrams and bigrams classifies each paragraph as a known family, ``unknown`` (any other
licence) or no licence. Its probabilities are calibrated on held-out paragraphs whose unknown licences were not seen
in training. A predicted family is confirmed if the paragraph also contains most of one of that family's templates.
Each text is scanned within its partition, so no shuffle is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gameshelf.llm.arrays import make_text_udf
from gameshelf.llm.columns import to_valid_text
from gameshelf.llm.licence_templates import (
    NOTICE_PREFIXES,
    HARD_NEGATIVES,
    OTHER_LICENCES,
    TEMPLATES,
)
from gameshelf.llm.linear import fit_logistic, minimise, softmax
from gameshelf.llm.paragraphs import NGrams, Paragraphs

NO_LICENCE, UNKNOWN = "none", "unknown"
MIN_CONTAINMENT = 0.75
PARAGRAPHS_PER_FAMILY = 120

_L2_PENALTY = 0.05
_SHORT_NOTICE = 8
_FINDING_SCHEMA = "struct<paragraph: int, family: string, probability: double, containment: double, confirmed: boolean>"

Templates = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier with per-class n-gram weights and each family's templates stored as n-gram sets."""

    classes: tuple[str, ...]
    ngrams: NGrams
    weights: np.ndarray
    bias: np.ndarray
    templates: Mapping[str, list[frozenset[int]]]

    @classmethod
    def fit(
        cls, templates: Templates = TEMPLATES, n_per_family: int = PARAGRAPHS_PER_FAMILY
    ) -> "LicenceModel":
        """Train on ``n_per_family`` paragraphs generated from each family's templates; calibrate on a held-out set."""
        classes = (NO_LICENCE, UNKNOWN, *templates)
        vocab_texts = [
            *(text for texts in templates.values() for text in texts),
            *NOTICE_PREFIXES,
            *HARD_NEGATIVES,
        ]
        ngrams = NGrams.of(Paragraphs.whole(vocab_texts))

        def build_dataset(
            other_licences: Sequence[str], seed: int
        ) -> tuple[np.ndarray, np.ndarray]:
            texts, labels = zip(
                *generate_training_paragraphs(
                    templates, other_licences, n_per_family, seed
                ),
                strict=True,
            )
            return (
                ngrams.matrix(Paragraphs.whole(texts)),
                np.eye(len(classes))[[*map(classes.index, labels)]],
            )

        template_ngrams = {
            family: [
                frozenset(np.flatnonzero(row).tolist())
                for row in ngrams.matrix(Paragraphs.whole(texts))
            ]
            for family, texts in templates.items()
        }
        model = cls(
            classes,
            ngrams,
            *fit_logistic(*build_dataset(OTHER_LICENCES[::2], seed=0), _L2_PENALTY),
            template_ngrams,
        )
        return model._calibrated(*build_dataset(OTHER_LICENCES[1::2], seed=1))

    def findings(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's findings: the paragraphs whose probability of stating a licence exceeds 0.5."""
        paragraphs = Paragraphs.of(texts)
        ngram_ids, offsets = self.ngrams.present(paragraphs)
        nonempty_idx = np.flatnonzero(np.diff(offsets))
        probs = softmax(
            np.add.reduceat(self.weights.take(ngram_ids, axis=0), offsets[nonempty_idx])
            + self.bias
        )

        results = [[] for _ in range(len(texts))]
        has_licence = probs[:, 0] < 0.5
        for paragraph_idx, class_probs in zip(
            nonempty_idx[has_licence].tolist(), probs[has_licence], strict=True
        ):
            family, probability = self.classes[1 + class_probs[1:].argmax()], round(
                float(class_probs[1:].max()), 4
            )
            ngram_set = set(
                ngram_ids[offsets[paragraph_idx] : offsets[paragraph_idx + 1]].tolist()
            )
            containment = max(
                (
                    len(ngram_set & template) / len(template)
                    for template in self.templates.get(family, ())
                ),
                default=0,
            )
            text_idx, position = paragraphs.locate(paragraph_idx)
            results[text_idx].append(
                (
                    position,
                    family,
                    probability,
                    containment,
                    containment >= MIN_CONTAINMENT,
                )
            )
        return results

    def _calibrated(self, features: np.ndarray, targets: np.ndarray) -> "LicenceModel":
        """Return a copy with all logits scaled and the unknown class shifted to maximise held-out likelihood."""
        logits = features @ self.weights + self.bias
        is_unknown = np.array(self.classes) == UNKNOWN

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            probs = softmax(params[0] * logits + params[1] * is_unknown)
            deviation = params - [1, 0]
            errors = probs - targets
            loss = deviation @ deviation / 2 - (targets * np.log(probs + 1e-300)).sum()
            return loss, deviation + [
                (errors * logits).sum(),
                errors[:, is_unknown].sum(),
            ]

        scale, shift = minimise(objective, np.array([1.0, 0.0])).astype(np.float32)
        return replace(
            self,
            weights=scale * self.weights,
            bias=scale * self.bias + shift * is_unknown,
        )


@cache
def default_model() -> LicenceModel:
    """Return the cached model for the built-in templates. The first call takes a few seconds to train it."""
    return LicenceModel.fit()


def detect_licences(text: Column | str, model: LicenceModel | None = None) -> Column:
    """Scan the full text and return a finding for each paragraph that states a licence, in order.

    Each finding has the zero-based ``paragraph`` index, the most likely ``family`` and its ``probability``, the
    ``containment`` (the largest fraction of any of that family's templates found in the paragraph), and whether that
    is high enough to be ``confirmed``. An ``unknown`` licence is never confirmed. Null or empty texts have no
    findings. The result depends only on the text, so duplicate rows get the same findings regardless of other columns.
    """
    return make_text_udf(
        (model or default_model()).findings, f"array<{_FINDING_SCHEMA}>"
    )(to_valid_text(text))


def confirmed_families(findings: Column | str) -> Column:
    """Return the distinct families of the confirmed findings, sorted alphabetically."""
    return F.sort_array(
        F.array_distinct(
            F.filter(findings, lambda finding: finding["confirmed"])["family"]
        )
    )


def generate_training_paragraphs(
    templates: Templates, other_licences: Sequence[str], n_per_family: int, seed: int
) -> list[tuple[str, str]]:
    """Generate labelled paragraphs: notices augmented with prefixes, word dropout and filler, plus negative examples."""
    rng = Random(seed)
    notices = [text.split() for texts in templates.values() for text in texts]
    legal_words = [
        word for words in notices if len(words) > _SHORT_NOTICE for word in words
    ] or ["the"]
    name_words = [
        word for words in notices for word in words[:_SHORT_NOTICE] if word.isalnum()
    ]

    def make_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9)))

    def make_filler(max_words: int) -> list[str]:
        legal_word_prob = rng.random() * 0.6
        n_words = rng.randint(0, max_words)
        return [
            rng.choice(legal_words) if rng.random() < legal_word_prob else make_word()
            for _ in range(n_words)
        ]

    def augment_notice(notice: str) -> str:
        words = notice.split()
        if len(words) > _SHORT_NOTICE:
            words = [word for word in words if rng.random() > 0.05]
        elif rng.random() < 0.6:
            words.insert(0, rng.choice(NOTICE_PREFIXES))
        max_filler_words = rng.choice([0, 0, 5, 30])
        return " ".join(
            make_filler(max_filler_words) + words + make_filler(max_filler_words)
        )

    def make_unknown_notice() -> str:
        name = rng.choice([*other_licences, make_word(), make_word()])
        version = rng.choice(["", "", " 1.0", ", Version 2.0"])
        statement = f"{rng.choice(NOTICE_PREFIXES)} the {name} License{version}"
        notice = rng.choice(
            [statement, statement, statement, f"SPDX-License-Identifier: {make_word()}"]
        )
        return " ".join([*make_filler(rng.choice([0, 10])), notice])

    def make_negative_example() -> str:
        # A single word, even a licence name, does not count as a licence notice.
        words = [rng.choice(name_words), *make_filler(rng.choice([0, 3, 20, 120]))]
        return " ".join([*words, *rng.sample(HARD_NEGATIVES, rng.choice([0, 0, 1, 3]))])

    return [
        *(
            (augment_notice(rng.choice(texts)), family)
            for family, texts in templates.items()
            for _ in range(n_per_family)
        ),
        *((make_unknown_notice(), UNKNOWN) for _ in range(2 * n_per_family)),
        *((make_negative_example(), NO_LICENCE) for _ in range(12 * n_per_family)),
    ]
