"""Builders for small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "\ufeffé𝔸 好评\x00 x",
    "x" * 60_000,
    "1" * 30_000,
    "la " * 20_000,
]

# Names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "digest",
    "node",
    "spans",
    "start",
    "bytes",
    "id",
    "words",
    "length",
    "lot",
    "_salt",
    "a.b `c",
)


def words(count, seed):
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_prose(num_words, seed):
    rng = Random(seed)
    stop_words = ["the", "of", "and", "to", "in", "is", "that", "it", "for", "with"]
    tokens = [
        rng.choice(stop_words) if rng.random() < 0.3 else word
        for word in words(num_words, seed)
    ]
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def apply_random_edits(text, num_edits, seed):
    tokens = text.split(" ")
    for i, word in zip(
        Random(seed).sample(range(len(tokens)), num_edits),
        words(num_edits, f"new {seed}"),
        strict=True,
    ):
        tokens[i] = word
    return " ".join(tokens)


def table(texts, ids=None, key="doc_id", extras=()):
    columns = {
        key: pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return pa.table(
        columns | {name: pa.array([name] * len(texts), pa.string()) for name in extras}
    )


def documents(spark, texts, ids=None, extras=()):
    return spark.createDataFrame(table(texts, ids, extras=extras)).coalesce(3)


def benchmark(spark, texts, ids=None):
    return spark.createDataFrame(table(texts, ids, "item_id")).coalesce(1)


def evaluate_per_text(spark, texts, column):
    """Evaluate a column expression on each text and return the values in input order."""
    result_df = documents(spark, texts).select("doc_id", column.alias("value"))
    return result_df.toArrow().sort_by("doc_id")["value"].to_pylist()
