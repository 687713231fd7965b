"""Test benchmark leak detection against a brute-force comparison of every window with every benchmark item."""

import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from gameshelf.llm import queries, simhash
from gameshelf.llm.decontamination import OverlapConfig, decontaminate, find_leaks
from tests import brute_force
from tests.compare import LARGE_DATA_CONF, assert_rows, settings
from tests.llm import made_up


def extract_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def build_shingles(words, width):
    return list(zip(*(words[offset:] for offset in range(width)), strict=False))


def find_leaks_brute_force(docs, items):
    items = [
        (item_id, words)
        for item_id, text in set(items)
        if (words := extract_words(text))
    ]
    for doc_id, text in docs:
        shingles_by_width = {
            width: build_shingles(extract_words(text), width)
            for width in {min(len(words), 5) for _, words in items}
        }
        for item_id, words in items:
            item_shingles, doc_shingles = (
                Counter(build_shingles(words, min(len(words), 5))),
                shingles_by_width[min(len(words), 5)],
            )
            if item_shingles.keys().isdisjoint(doc_shingles):
                continue
            window_size = min(item_shingles.total(), len(doc_shingles))
            windows = (
                Counter(doc_shingles[i : i + window_size])
                for i in range(len(doc_shingles) - window_size + 1)
            )
            scores = [
                Fraction(
                    (window & item_shingles).total(), (window | item_shingles).total()
                )
                for window in windows
            ]
            if max(scores) >= Fraction(4, 5):
                yield doc_id, item_id, scores.index(max(scores)), len(words), float(
                    max(scores)
                )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_sliding_window_simhashes_match_reference(spark):
    rng = Random(1)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(12)] * 2
    rows = [(span, span, hashes) for span in (1, 4, 15, 24)]
    df = spark.createDataFrame(rows, "row int, span int, shingles array<long>")

    def compute_simhash(window):
        return to_signed_int64(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(value >> bit & 1 for value in window) > len(window)
            )
        )

    expected = [
        (span, i, compute_simhash(hashes[i : i + span]))
        for span in (1, 4, 15, 24)
        for i in range(25 - span)
    ]
    assert_rows(simhash.compute_window_simhashes(df.coalesce(1), ["row"]), expected)


def test_hamming_join_returns_each_pair_within_radius_once(spark):
    rng = Random(2)
    items = [rng.getrandbits(64) for _ in range(10)]
    bit_flips = [rng.sample(range(64), size) for size in range(22) for _ in range(10)]
    bit_flips += [[64 * step // size for step in range(size)] for size in (16, 17, 18)]
    probes = [rng.choice(items) ^ sum(1 << bit for bit in bits) for bits in bit_flips]

    def create_simhash_df(hashes, id_col):
        rows = [(0, i, to_signed_int64(value)) for i, value in enumerate(hashes)]
        return spark.createDataFrame(
            rows, f"key int, {id_col} int, simhash long"
        ).coalesce(1)

    joined_df = simhash.join_within_hamming_radius(
        create_simhash_df(probes, "probe"),
        create_simhash_df(items, "item"),
        ["key"],
        radius=17,
        blocks=6,
    )
    pairs = [
        (i, j, (probe ^ item).bit_count())
        for i, probe in enumerate(probes)
        for j, item in enumerate(items)
    ]
    assert_rows(
        joined_df.select("probe", "item", "distance"),
        [pair for pair in pairs if pair[2] <= 17],
    )


@pytest.fixture(scope="module")
def planted():
    """Return texts and benchmark items. Texts are clean or embed an item verbatim, reformatted, edited or truncated."""
    items = [made_up.generate_prose(size, size) for size in (14, 40, 60, 120, 900)] + [
        "Three little words",
        "hey ho " * 15,
    ]
    texts = [
        made_up.generate_prose(300, "clean"),
        items[2].split(" ", 3)[3],
        "hey ho " * 9,
        "three little",
        *made_up.EDGE_CASE_TEXTS,
    ]
    for seed, item in enumerate(items):
        variants = [
            item,
            item.upper().replace(" ", ",\n"),
            item[: len(item) // 2],
            f"{item} {item}",
        ]
        variants += [
            made_up.apply_random_edits(item, num_edits, seed) for num_edits in (1, 2, 3)
        ]
        for i, variant in enumerate(variants):
            texts.append(
                f"{made_up.generate_prose(i * 9, f'a{i}')} {variant} {made_up.generate_prose(i % 2 * 30, 'b')}"
            )
    return texts, [*items, None, "?!", items[0], items[0]]


def test_find_leaks_matches_brute_force_at_max_radius(spark, planted):
    texts, items = planted
    item_ids = [*range(len(items) - 1), 0]
    expected = list(
        find_leaks_brute_force(enumerate(texts), zip(item_ids, items, strict=True))
    )
    exhaustive_config = OverlapConfig(radius=64, blocks=32)
    with settings(spark, LARGE_DATA_CONF):
        leaks_df = find_leaks(
            made_up.documents(spark, texts),
            made_up.benchmark(spark, items, item_ids),
            exhaustive_config,
        )
        assert_rows(leaks_df.drop("distance"), expected)


def test_drops_only_contaminated_rows_regardless_of_ids_and_columns(spark, planted):
    texts, items = planted
    contaminated_texts = {
        text
        for text, *_ in find_leaks_brute_force(
            zip(texts, texts, strict=True), enumerate(items)
        )
    }
    rows = [(None if i % 3 else 1, text) for i, text in enumerate(texts)] * 2
    docs = made_up.documents(
        spark,
        [text for _, text in rows],
        [doc_id for doc_id, _ in rows],
        made_up.CONFLICTING_COLUMN_NAMES,
    )
    clean_df = decontaminate(docs, made_up.benchmark(spark, items))
    assert (
        20 < len(contaminated_texts) < len(texts) - 20
        and clean_df.dtypes == docs.dtypes
    )
    assert_rows(
        clean_df,
        [
            (*row, *made_up.CONFLICTING_COLUMN_NAMES)
            for row in rows
            if row[1] not in contaminated_texts
        ],
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], ["some words"]), (["some words"], [])],
    ids=["no_texts", "no_items"],
)
def test_empty_input_returns_no_leaks(spark, texts, items):
    assert (
        find_leaks(
            made_up.documents(spark, texts), made_up.benchmark(spark, items)
        ).collect()
        == []
    )


def test_benchmark_leaks_query_matches_brute_force(spark, small_dir):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in brute_force.table(small_dir, "documents")
    ]
    items = [
        (item["item_id"], item["text"])
        for item in brute_force.table(small_dir, "benchmark")
    ]
    expected = list(find_leaks_brute_force(docs, items))
    assert expected
    assert_rows(queries.benchmark_leaks(spark, small_dir).drop("distance"), expected)
