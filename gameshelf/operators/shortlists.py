"""Per-block task logic for ``similar.similar_games``: build an inverted index of trait subsets and rank candidates.

A game is "large" if it has more than ``MAX_FULLY_INDEXED_TRAITS`` traits. All other games are fully indexed.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from gameshelf.llm.arrays import (
    key_change_mask,
    expand_counts,
    build_list_array,
    mix64,
    counts_to_offsets,
    slices,
)

MAX_FULLY_INDEXED_TRAITS = 10
# Approximate memory cost of a posting and of a candidate, relative to one subset.
POSTING_WEIGHT = 6
CANDIDATE_WEIGHT = 2

LOWER_BOUND_SCHEMA = "appid bigint, size int, part array<int>, floor double"
TOP_MATCHES_SCHEMA = (
    "appid bigint, similar_appids array<bigint>, similarities array<double>"
)
CANDIDATES_SCHEMA = f"{TOP_MATCHES_SCHEMA}, bound double, floor double"

_PAIR_BATCH_SIZE = 1 << 16
_SHARED_COUNT_BITS = MAX_FULLY_INDEXED_TRAITS.bit_length()

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _InvertedIndex(NamedTuple):
    """Inverted index from trait subsets to games, which are numbered by ascending ``appid``.

    Posting lists are stored contiguously, each sorted by ascending trait count. Each entry has its ``game``, the
    number of traits ``shared`` by the games in its list, and the list's ``start`` and ``length``.
    """

    appid: np.ndarray
    size: np.ndarray
    floor: np.ndarray
    part: pa.Array
    game: np.ndarray
    shared: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def stretches(self) -> Iterator[np.ndarray]:
        """Yield the indices of all entries in batches."""
        for start in range(0, len(self.game) + 1, _PAIR_BATCH_SIZE):
            yield np.arange(start, min(start + _PAIR_BATCH_SIZE, len(self.game)))

    def bound(self, entries: np.ndarray, position: np.ndarray | int) -> np.ndarray:
        """Return a lower bound on the similarity of each entry's game to the game at ``position`` in the same list."""
        shared = self.shared[entries]
        candidate_idx = self.game[self.start[entries] + position]
        return shared / (
            self.size[self.game[entries]] + self.size[candidate_idx] - shared
        )


def compute_lower_bounds(block: pa.Table, top_k: int, memory_budget: int) -> pa.Table:
    """Return each game with the highest top-k similarity threshold (``floor``) that the posting lists guarantee.

    The block must contain one posting per game.
    """
    column_names = ["appid", "size", "part", "floor"]
    indexes = (
        _build_index(postings, top_k)
        for postings in _iter_posting_batches(block, memory_budget)
    )
    return pa.concat_tables(
        pa.table({name: getattr(index, name) for name in column_names})
        for index in indexes
    )


def find_block_candidates(block: pa.Table, top_k: int, memory_budget: int) -> pa.Table:
    """Find each game's top candidates in a block of postings.

    Rows with a null ``stem`` (subset prefix) hold the full trait sets of the large games.
    """
    large_games = block.filter(block["stem"].is_null()).sort_by("appid")
    empty_ids = np.zeros(0, np.int64)
    empty_scores = np.zeros(0)
    candidate_tables = [
        _group_pairs_into_rows(
            empty_ids, empty_ids, empty_scores, bound=empty_scores, floor=empty_scores
        )
    ]
    for postings in _iter_posting_batches(block, memory_budget):
        candidate_tables += _probe_index(
            _build_index(postings, top_k), large_games, top_k
        )
    return pa.concat_tables(candidate_tables).combine_chunks()


def best(block: pa.Table, top_k: int) -> pa.Table:
    """Return each game's ``top_k`` matches, pruning candidates whose similarity or bound is below its max ``floor``."""
    appid, game_idx = np.unique(block["appid"].to_numpy(), return_inverse=True)
    thresholds = np.zeros(len(appid))
    np.maximum.at(thresholds, game_idx, block["floor"].to_numpy())
    similarity, offsets = _flatten_list_column(block["similarities"])
    query_idx, bound = (
        np.repeat(values, np.diff(offsets))
        for values in (game_idx, block["bound"].to_numpy())
    )
    is_eligible = np.minimum(similarity, bound) >= thresholds[query_idx]
    candidate_appid, candidate_idx = np.unique(
        _flatten_list_column(block["similar_appids"])[0][is_eligible],
        return_inverse=True,
    )
    query_idx, candidate_idx, similarity = _distinct(
        query_idx[is_eligible], candidate_idx, similarity[is_eligible]
    )
    top_pairs = _select_top_pairs(
        query_idx, similarity, np.ones(len(query_idx), bool), top_k
    )
    return _group_pairs_into_rows(
        appid[query_idx[top_pairs]],
        candidate_appid[candidate_idx[top_pairs]],
        similarity[top_pairs],
    )


def _iter_posting_batches(block: pa.Table, memory_budget: int) -> Iterator[pa.Table]:
    """Yield a block's postings in batches, keeping postings with the same prefix (``stem``) together."""
    is_posting = block["stem"].is_valid().to_numpy()
    prefix_ids = np.full(len(block), -1, np.int32)
    prefix_ids[is_posting] = np.unique(
        block["stem"].drop_null().to_numpy(), return_inverse=True
    )[1]
    weights = np.bincount(
        prefix_ids[is_posting],
        (1 << block["free"].drop_null().to_numpy()) + POSTING_WEIGHT,
    )
    for batch in slices(weights.astype(np.int64), memory_budget // 8 + 1):
        yield block.filter((prefix_ids >= batch.start) & (prefix_ids < batch.stop))


def _build_index(postings: pa.Table, top_k: int) -> _InvertedIndex:
    appid, first_rows, game_idx = np.unique(
        postings["appid"].to_numpy(), return_index=True, return_inverse=True
    )
    size, thresholds = (
        postings[name].to_numpy()[first_rows] for name in ("size", "floor")
    )
    size_order = np.argsort(size, kind="stable").astype(np.int32)
    packed_entries, list_lengths = _build_posting_lists(
        postings, np.argsort(size_order)[game_idx]
    )
    start, length = (
        np.repeat(values.astype(np.int32), list_lengths)
        for values in (counts_to_offsets(list_lengths)[:-1], list_lengths)
    )
    game_idx = size_order[packed_entries >> _SHARED_COUNT_BITS]
    shared = packed_entries & ((1 << _SHARED_COUNT_BITS) - 1)
    index = _InvertedIndex(
        appid,
        size,
        thresholds,
        postings["part"].take(first_rows),
        game_idx,
        shared,
        start,
        length,
    )
    for entries in index.stretches():
        eligible_entries = entries[
            (length[entries] > top_k)
            & (size[game_idx[entries]] <= MAX_FULLY_INDEXED_TRAITS)
        ]
        np.maximum.at(
            thresholds, game_idx[eligible_entries], index.bound(eligible_entries, top_k)
        )
    return index


def _hash_subsets(
    postings: pa.Table, game_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the postings' subset hashes, each with its game index and subset size packed into one integer."""
    prefix_hashes, prefix_lengths, free_trait_counts = (
        postings[name].to_numpy() for name in ("stem", "depth", "free")
    )
    traits, offsets = _flatten_list_column(postings["part"])
    packed_entries = (game_idx << _SHARED_COUNT_BITS | prefix_lengths).astype(np.int32)
    for num_free_traits in np.unique(free_trait_counts):
        rows = np.flatnonzero(free_trait_counts == num_free_traits)
        hashes = prefix_hashes[None, rows]
        for position in range(num_free_traits):
            hashes = np.vstack(
                [
                    hashes,
                    hashes ^ mix64(traits[offsets[rows] + position] + 1).view(np.int64),
                ]
            )
        yield hashes.ravel(), (
            packed_entries[rows]
            + np.bitwise_count(np.arange(1 << num_free_traits))[:, None]
        ).ravel()


def _build_posting_lists(
    postings: pa.Table, game_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated sorted posting lists of all subsets that occur more than once, and their lengths."""
    hashes, packed_entries = map(
        np.concatenate, zip(*_hash_subsets(postings, game_idx), strict=True)
    )
    packed_entries = packed_entries[np.argsort(hashes)]
    hashes.sort()
    is_list_start = key_change_mask(hashes)
    del hashes
    is_repeated = ~(is_list_start & np.append(is_list_start[1:], True))
    entries = np.cumsum(is_list_start[is_repeated]) << 32 | packed_entries[is_repeated]
    entries.sort()
    entries = entries[key_change_mask(entries)]
    return entries.astype(np.int32), np.bincount(entries >> 32)[1:]


def _probe_index(
    index: _InvertedIndex, large_games: pa.Table, top_k: int
) -> Iterator[pa.Table]:
    """Yield each game's candidates from the first ``top_k + 1`` entries of the lists that can meet its threshold."""
    is_large = index.size > MAX_FULLY_INDEXED_TRAITS
    large_game_rows = len(index.appid) + np.searchsorted(
        large_games["appid"].to_numpy(), index.appid
    )
    trait_lists = pa.chunked_array(index.part.chunks + large_games["part"].chunks)
    traits, offsets = _flatten_list_column(
        trait_lists.take(
            np.where(is_large, large_game_rows, np.arange(len(index.appid)))
        )
    )
    large_game_idx = np.flatnonzero(is_large)
    game_trait_keys = (
        np.repeat(large_game_idx, index.size[large_game_idx]) << 32
        | traits[np.repeat(is_large, index.size)]
    )

    def compute_exact_jaccard(
        query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        smaller_idx, larger_idx = np.where(
            index.size[query_idx] < index.size[candidate_idx],
            [query_idx, candidate_idx],
            [candidate_idx, query_idx],
        )
        pair_idx, position = expand_counts(index.size[smaller_idx])
        lookup_keys = (
            larger_idx[pair_idx] << 32
            | traits[offsets[smaller_idx[pair_idx]] + position]
        )
        shared = np.bincount(
            pair_idx,
            game_trait_keys.take(
                np.searchsorted(game_trait_keys, lookup_keys), mode="clip"
            )
            == lookup_keys,
        )
        return shared / (index.size[query_idx] + index.size[candidate_idx] - shared)

    probe_entries = np.concatenate(
        [
            entry_batch[
                index.bound(entry_batch, 0) >= index.floor[index.game[entry_batch]]
            ]
            for entry_batch in index.stretches()
        ]
    )
    probe_entries = probe_entries[np.argsort(index.game[probe_entries])]
    probe_lengths = np.minimum(index.length[probe_entries], top_k + 1)
    for batch in slices(probe_lengths, _PAIR_BATCH_SIZE):
        probe_idx, position = expand_counts(probe_lengths[batch])
        entries = probe_entries[batch][probe_idx]
        query_idx, candidate_idx, bound = (
            index.game[entries],
            index.game[index.start[entries] + position],
            index.bound(entries, position),
        )
        is_eligible = (bound >= index.floor[query_idx]) & (query_idx != candidate_idx)
        query_idx, candidate_idx, bound = _distinct(
            query_idx[is_eligible], candidate_idx[is_eligible], bound[is_eligible]
        )
        # Two fully indexed games also share the posting list of their full intersection, where the bound is exact.
        similarity = bound.copy()
        inexact_pairs = np.flatnonzero(is_large[query_idx] | is_large[candidate_idx])
        for pair_batch in slices(
            np.minimum(
                index.size[query_idx[inexact_pairs]],
                index.size[candidate_idx[inexact_pairs]],
            ),
            _PAIR_BATCH_SIZE,
        ):
            similarity[inexact_pairs[pair_batch]] = compute_exact_jaccard(
                query_idx[inexact_pairs[pair_batch]],
                candidate_idx[inexact_pairs[pair_batch]],
            )
        # Another task's threshold may still prune a candidate scoring above its bound, so don't count it toward top_k.
        counts_toward_k = is_large[query_idx] | (similarity == bound)
        top_pairs = _select_top_pairs(query_idx, similarity, counts_toward_k, top_k)
        query_idx, candidate_idx, bound = (
            query_idx[top_pairs],
            candidate_idx[top_pairs],
            np.where(counts_toward_k, 1.0, bound)[top_pairs],
        )
        yield _group_pairs_into_rows(
            index.appid[query_idx],
            index.appid[candidate_idx],
            similarity[top_pairs],
            bound=bound,
            floor=index.floor[query_idx],
        )


def _distinct(
    query_idx: np.ndarray, candidate_idx: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate pairs, keeping the highest score for each, and return them in ascending pair order."""
    pair_keys = query_idx.astype(np.int64) << 32 | candidate_idx
    order = np.argsort(pair_keys)
    starts = np.flatnonzero(key_change_mask(pair_keys[order]))
    pair_keys = pair_keys[order[starts]]
    return (
        pair_keys >> 32,
        pair_keys & 0xFFFFFFFF,
        np.maximum.reduceat(scores[order], starts),
    )


def _select_top_pairs(
    query_idx: np.ndarray,
    similarity: np.ndarray,
    counts_toward_k: np.ndarray,
    top_k: int,
) -> np.ndarray:
    """Return the indices of each game's top pairs by descending similarity, with ties in input order.

    Selection stops for a game once it has ``top_k`` pairs flagged in ``counts_toward_k``.
    """
    unique_scores = np.unique(similarity)
    order = np.argsort(
        query_idx * len(unique_scores) - np.searchsorted(unique_scores, similarity),
        kind="stable",
    )
    preceding_counts = counts_to_offsets(counts_toward_k[order])[:-1]
    return order[
        preceding_counts
        - np.maximum.accumulate(preceding_counts * key_change_mask(query_idx[order]))
        < top_k
    ]


def _group_pairs_into_rows(
    appid: np.ndarray,
    similar_appid: np.ndarray,
    similarity: np.ndarray,
    **group_cols: np.ndarray,
) -> pa.Table:
    """Collect consecutive pairs with the same ``appid`` and ``group_cols`` values into one row with list columns."""
    starts = np.flatnonzero(key_change_mask(appid, *group_cols.values()))
    offsets = np.append(starts, len(appid))
    list_cols = {
        "similar_appids": build_list_array(offsets, similar_appid),
        "similarities": build_list_array(offsets, similarity),
    }
    return pa.table(
        {"appid": appid[starts]}
        | list_cols
        | {name: values[starts] for name, values in group_cols.items()}
    )


def _flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list column."""
    list_array = column.combine_chunks()
    return list_array.flatten().to_numpy(), counts_to_offsets(
        list_array.value_lengths().to_numpy()
    )
