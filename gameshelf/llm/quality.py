"""Filter low-quality and abusive documents out of a training corpus using weak supervision.

Overlapping labelling functions vote on every document. A label model estimates each function's accuracy from the
votes, and its posterior labels train a linear classifier on hashed features, which then scores every document. Each
quality aspect has its own labelling functions and classifier, because low quality says nothing about abuse and a
single latent class could only model one of them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.llm.arrays import get_bytes_and_offsets, make_text_udf
from gameshelf.llm.columns import to_utf8_bytes, to_valid_text
from gameshelf.llm.linear import fit_logistic, softmax
from gameshelf.llm.near_duplicates import SKETCH_SCHEMA, SimilarityConfig
from gameshelf.llm.quality_signals import ABUSIVE_WORDS, DIMENSIONS, Signals
from gameshelf.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel
from gameshelf.operators.lookup import lookup_join
from gameshelf.sources.scratch import scratch_scope, scratch_table

MIN_SCORE = 0.5
TRAINING_DOCS = 4_000
MINED_DOCS = 2_000

_L2_PENALTY = 0.01
_SAMPLING_BUCKETS = 1 << 52
# Thresholds for a mined word: minimum abusive document count, minimum lift, and maximum share of civil documents.
_MIN_ABUSIVE_TEXTS = 5
_MIN_LIFT = 15
_MAX_CIVIL_SHARE = 0.003
# Use short LSH bands so that texts with mostly the same wording almost certainly share a bucket.
_SAMPLE_DEDUP_CONFIG = SimilarityConfig(bands=16, band_size=2)


@dataclass(frozen=True)
class LabellingFunction:
    """Threshold rule on a text metric: bad above ``bad_above``, good up to ``good_up_to``, otherwise abstain."""

    measure: str
    good_up_to: float
    bad_above: float

    def vote(self, signals: Signals) -> np.ndarray:
        """Return one vote per text."""
        values = signals.measures[self.measure]
        return np.where(
            values > self.bad_above,
            BAD,
            np.where(values <= self.good_up_to, GOOD, ABSTAIN),
        )


ASPECTS = {
    "quality": (
        LabellingFunction("unlike_prose", 0.2, 0.45),
        LabellingFunction("symbols", 0.1, 0.25),
        LabellingFunction("letterless", 0.1, 0.25),
        LabellingFunction("shouting", 0.2, 0.4),
        LabellingFunction("doubled_marks", 0.05, 0.2),
        LabellingFunction("echoes", 0.1, 0.25),
        LabellingFunction("repeated_pairs", 0.4, 0.65),
        LabellingFunction("monotony", 0.2, 0.3),
    ),
    "civility": (
        LabellingFunction("abusive_words", 1, 1),
        LabellingFunction("distinct_abuse", 1, 1),
        LabellingFunction("abuse_per_100", 0.2, 0.5),
    ),
}


@dataclass(frozen=True)
class Heuristics:
    """Labelling functions for each aspect, and a lower-case lexicon of abusive words."""

    aspects: Mapping[str, Sequence[LabellingFunction]] = field(
        default_factory=ASPECTS.copy
    )
    abusive_words: Sequence[str] = ABUSIVE_WORDS

    def votes(self, texts: pa.Array) -> list[bytes]:
        """Return each text's votes packed as int8, one per labelling function, in aspect order."""
        signals = Signals(texts, self.abusive_words)
        votes = [
            labeller.vote(signals)
            for labellers in self.aspects.values()
            for labeller in labellers
        ]
        return [row.tobytes() for row in np.column_stack(votes).astype(np.int8)]

    def features(self, texts: pa.Array) -> list[bytes]:
        """Return each text's hashed feature vector packed as float32."""
        return [row.tobytes() for row in Signals(texts, self.abusive_words).features()]

    def by_aspect(self, votes: pa.ChunkedArray) -> dict[str, np.ndarray]:
        """Unpack ``votes`` into one label matrix per aspect."""
        ends = np.cumsum([len(labellers) for labellers in self.aspects.values()])
        return dict(
            zip(
                self.aspects,
                np.hsplit(_unpack_matrix(votes, np.int8, ends[-1]), ends[:-1]),
                strict=True,
            )
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted label model and classifier weights and biases for each aspect."""

    heuristics: Heuristics
    label_models: Mapping[str, LabelModel]
    scorers: Mapping[str, tuple[np.ndarray, np.ndarray]]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good in each aspect. Texts without words score 0."""
        signals = Signals(texts, self.heuristics.abusive_words)
        features = signals.features()
        probs = (
            softmax(features @ weights + bias)[:, 1].astype(float)
            for weights, bias in self.scorers.values()
        )
        return pa.StructArray.from_arrays(
            [prob.round(4) * signals.has_words for prob in probs], list(self.scorers)
        )


def mine_abusive_words(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = MINED_DOCS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Heuristics:
    """Return the default heuristics with their English-only lexicon extended by words mined from ``toxic`` texts.

    Samples at most ``max_per_class`` labelled ids per class, taking those with the lowest hashes. Exact and near
    duplicates count once; otherwise every rare word in a heavily duplicated toxic text would look abusive. Rows with
    a null id or label are skipped. If there are no labels, no words are added.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    is_toxic = F.col("toxic")
    class_samples = [
        valid_labels.filter(is_toxic == label)
        .orderBy(F.xxhash64("id"))
        .limit(max_per_class)
        for label in (True, False)
    ]
    with scratch_scope(docs.sparkSession):
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        sample = lookup_join(
            texts,
            scratch_table(class_samples[0].union(class_samples[1])),
            ["id"],
            "inner",
        )
        words = F.array_distinct(
            F.split(F.lower(to_valid_text("text")), r"[\p{Punct}\s]+")
        )
        sample = scratch_table(
            _deduplicate_sample(sample.select("toxic", "text")).select(
                "toxic", words.alias("words")
            )
        )
        counts = [
            F.count_if(is_toxic).alias("abusive"),
            F.count_if(~is_toxic).alias("civil"),
        ]
        total_abusive, total_civil = sample.agg(*counts).first()

        n_abusive = F.col("abusive")
        n_civil = F.col("civil")
        is_predictive = (
            (n_abusive >= _MIN_ABUSIVE_TEXTS)
            & (n_civil <= _MAX_CIVIL_SHARE * total_civil)
            & (F.col("word") != "")
        )
        is_predictive &= (
            n_abusive * total_civil >= _MIN_LIFT * (n_civil + 1) * total_abusive
        )
        mined_words = (
            sample.select("toxic", F.explode("words").alias("word"))
            .groupBy("word")
            .agg(*counts)
            .filter(is_predictive)
        )
        return Heuristics(
            abusive_words=sorted(
                {*ABUSIVE_WORDS, *(row.word for row in mined_words.collect())}
            )
        )


def fit_quality_model(
    docs: DataFrame,
    heuristics: Heuristics | None = None,
    training_docs: int = TRAINING_DOCS,
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model to a corpus using weak supervision.

    Label models are fitted to the votes on all distinct texts, so duplicates do not bias them. Classifiers are
    fitted to the posterior labels of at most ``training_docs`` texts. Sampling is hash-based, so it is independent
    of partitioning, and oversamples rare vote patterns, so rare defects are still learned. An empty corpus gives a
    model that scores every text 0.5.
    """
    heuristics = heuristics or Heuristics()
    texts = docs.select(to_utf8_bytes(text_col).alias("text")).withColumn(
        "lot", F.xxhash64("text")
    )
    votes = make_text_udf(heuristics.votes, "binary")("text").alias("votes")
    features = make_text_udf(heuristics.features, "binary")("text").alias("features")
    with scratch_scope(docs.sparkSession):
        text_votes = scratch_table(texts.select("lot", votes).distinct())
        # n labelling functions produce at most 3 ** n vote patterns, regardless of corpus size.
        pattern_counts = scratch_table(text_votes.groupBy("votes").count())
        sampling_key = F.pmod("lot", F.lit(_SAMPLING_BUCKETS)) * F.sqrt("count")
        sampled_hashes = (
            lookup_join(text_votes, pattern_counts, ["votes"])
            .orderBy(sampling_key, "lot")
            .limit(training_docs)
        )
        sampled_texts = lookup_join(
            texts, scratch_table(sampled_hashes), ["lot"], "inner"
        ).dropDuplicates(["lot"])
        sample = sampled_texts.select("lot", "votes", features).toArrow().sort_by("lot")
        patterns = pattern_counts.toArrow().sort_by("votes")

    feature_matrix = _unpack_matrix(sample["features"], np.float32, DIMENSIONS)
    sample_votes = heuristics.by_aspect(sample["votes"])
    label_models = {
        aspect: LabelModel.fit(label_matrix, patterns["count"].to_numpy())
        for aspect, label_matrix in heuristics.by_aspect(patterns["votes"]).items()
    }
    scorers = {
        aspect: fit_logistic(
            feature_matrix, model.posterior(sample_votes[aspect]), _L2_PENALTY
        )
        for aspect, model in label_models.items()
    }
    return QualityModel(heuristics, label_models, scorers)


def quality_scores(text_col: Column | str, model: QualityModel) -> Column:
    """Return a struct with a score from 0 to 1 per aspect, computed on the full text. Null or blank texts score 0.

    For a given model, scores depend only on the text, so duplicate texts score the same regardless of other columns.
    """
    fields = ", ".join(f"`{aspect}`: double" for aspect in model.scorers)
    return make_text_udf(model.scores, f"struct<{fields}>")(to_utf8_bytes(text_col))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return rows that score at least ``min_score`` in every aspect, preserving all columns and duplicates."""

    def meets_threshold(texts: pa.Array) -> pa.Array:
        return pa.array(np.min(model.scores(texts).flatten(), axis=0) >= min_score)

    return docs.filter(
        make_text_udf(meets_threshold, "boolean")(to_utf8_bytes(text_col))
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop exact and near duplicates, keeping rows that have the lowest hash in every LSH bucket of their ``text``."""
    buckets = make_text_udf(_SAMPLE_DEDUP_CONFIG.sketch, SKETCH_SCHEMA)(
        to_valid_text("text")
    )["buckets"]
    sketches = scratch_table(
        sample.distinct().withColumns(
            {"lot": F.xxhash64(*sample.columns), "buckets": buckets}
        )
    )
    bucket_members = sketches.select("lot", F.explode("buckets").alias("bucket"))
    bucket_minima = bucket_members.groupBy("bucket").agg(F.min("lot").alias("lot"))
    representatives = (
        bucket_minima.groupBy("lot")
        .count()
        .filter(F.col("count") == _SAMPLE_DEDUP_CONFIG.bands)
    )
    return sketches.join(representatives, "lot", "left_semi").select(sample.columns)


def _unpack_matrix(packed: pa.ChunkedArray, dtype: type, n_cols: int) -> np.ndarray:
    return (
        get_bytes_and_offsets(packed.combine_chunks())[0]
        .view(dtype)
        .reshape(-1, n_cols)
    )
