"""Single-machine reference implementations of the models, used to validate Spark's results."""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq


def table(data_dir, name="game_catalog"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def tokens(text):
    return [token for token in (text or "").split(";") if token]


def parse_genres(game):
    return tokens((game["genres"] or "").lower())


def is_finite(value):
    return value is not None and math.isfinite(value)


def compute_label(game):
    return int(
        game["negative_ratings"] != 0
        and game["positive_ratings"] / game["negative_ratings"] > 10
    )


def model_rows(games):
    complete_games = (
        game for game in games if None not in game.values() and is_finite(game["price"])
    )
    return [
        game | {"genre": genre, "label": compute_label(game)}
        for game in complete_games
        for genre in parse_genres(game)
    ]


def sigmoid(log_odds):
    return 0.5 * (1 + np.tanh(log_odds / 2))


def log_loss(labels, probabilities):
    return -np.mean(
        np.log(
            np.where(
                np.asarray(labels) == 1, probabilities, 1 - np.asarray(probabilities)
            )
        )
    )


def standardise(features, train_mask):
    std = features[train_mask].std(axis=0, ddof=1)
    return (features - features[train_mask].mean(axis=0)) / np.where(
        std > 0, std, np.inf
    )


def fit_elastic_net(features, labels, penalty, l1_ratio):
    """Return the intercept and weights minimising penalised mean log loss, via Newton steps with coordinate descent."""
    mean = features.mean(axis=0)
    design = np.column_stack([np.ones(len(features)), features - mean])
    penalty_mask = np.arange(design.shape[1]) > 0
    l1 = penalty * l1_ratio * penalty_mask
    l2 = penalty * (1 - l1_ratio) * penalty_mask
    weights = np.zeros(design.shape[1])
    for _ in range(15):
        probabilities = sigmoid(design @ weights)
        gradient = design.T @ (probabilities - labels) / len(design)
        hessian = (
            design.T
            @ (design * (probabilities * (1 - probabilities))[:, None])
            / len(design)
        )
        for j in list(range(len(weights))) * 30:
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = (
                np.sign(rho) * max(abs(rho) - l1[j], 0) / (hessian[j, j] + l2[j])
            )
            gradient += hessian[:, j] * (new_weight - weights[j])
            weights[j] = new_weight
    return weights[0] - weights[1:] @ mean, weights[1:]


def _build_raw_features(rows, genres):
    return np.array(
        [
            [
                *(row["genre"] == genre for genre in genres),
                row["price"],
                row["achievements"],
            ]
            for row in rows
        ]
    )


@dataclass
class ReferenceModel:
    genres: list
    deviations: np.ndarray
    intercept: float
    weights: np.ndarray

    @classmethod
    def fit(cls, rows, penalty=0.3, l1_ratio=0.8, train_mask=slice(None)):
        counts = Counter(row["genre"] for row in rows)
        genres = sorted(counts, key=lambda genre: (-counts[genre], genre))
        features = _build_raw_features(rows, genres[:-1])
        std = features.std(axis=0, ddof=1)
        labels = np.array([row["label"] for row in rows])
        coefficients = fit_elastic_net(
            (features / std)[train_mask], labels[train_mask], penalty, l1_ratio
        )
        return cls(genres, std, *coefficients)

    def predict(self, rows):
        return sigmoid(
            self.intercept
            + _build_raw_features(rows, self.genres[:-1])
            / self.deviations
            @ self.weights
        )

    def score(self, game):
        if not (
            parse_genres(game)
            and is_finite(game["price"])
            and is_finite(game["achievements"])
        ):
            return None
        return self.predict(
            [game | {"genre": genre} for genre in parse_genres(game)]
        ).mean()


def area_under_curve(labels, scores):
    negative_scores = np.sort(scores[labels == 0])
    num_below, num_at_or_below = (
        np.searchsorted(negative_scores, scores[labels == 1], side)
        for side in ("left", "right")
    )
    return np.mean((num_below + num_at_or_below) / 2) / len(negative_scores)


def fit_predict_softmax(features, labels, train_mask):
    """Fit a nearly unpenalised multinomial logistic regression by accelerated gradient descent and predict all rows."""
    design = np.column_stack(
        [np.ones(len(features)), standardise(features, train_mask)]
    )
    x_train = design[train_mask]
    y_train = np.eye(labels.max() + 1)[labels[train_mask]]
    step_size = 2 / np.linalg.eigvalsh(x_train.T @ x_train / len(x_train)).max()
    weights = lookahead = np.zeros((design.shape[1], y_train.shape[1]))
    for iteration in range(1_000):
        logits = x_train @ lookahead
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        new_weights = lookahead - step_size * (
            x_train.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - y_train)
            / len(x_train)
            + 1e-6 * lookahead
        )
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    return (design @ weights).argmax(axis=1)


def squared_distances(points, centroids):
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def k_means_cost(points, num_clusters, seed):
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < num_clusters:
        min_sq_distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
                ],
            ]
        )
    for _ in range(100):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()
