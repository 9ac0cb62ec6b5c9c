"""Test the array kernels that run inside tasks, using generated input and no Spark session."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import hyperminhash, patterns
from footfall.llm.arrays import HashTable, lengths_to_offsets
from footfall.llm.block_max import BlockMaxIndex, SparseRows
from footfall.llm.crf import LinearChainCRF, fit_crf
from footfall.llm.kd_tree import LOWEST, KDTree
from footfall.llm.tasks import align_chunks_to_groups
from footfall.llm.texts import Words, extract_letters
from tests.llm import plain

HYPOTHESIS_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)
TEXTS = st.lists(
    st.none() | st.text("aAbé \n\t\x00😀", max_size=40), min_size=1, max_size=6
)


def column(texts: list[str | None]) -> pa.Array:
    """Return the texts as a slice of a longer Arrow array, matching how tasks receive them."""
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 3), st.booleans())
def test_repeated_windows_match_reference_counts(texts, width, per_text):
    words = Words.of(column(texts)).single_spaced()
    assert words.counts.tolist() == [len(plain.split_words(text)) for text in texts]
    windows = {
        words.offsets[row] + start: (row * per_text, window)
        for row, text in enumerate(texts)
        for start, window in enumerate(
            plain.sliding_windows(plain.split_words(text), width)
        )
    }
    counts = Counter(windows.values())
    positions, group_ids = words.repeated_windows(width, per_text)
    assert positions.tolist() == [
        pos for pos, window in windows.items() if counts[window] > 1
    ]
    pairs = {(windows[pos], group_id) for pos, group_id in zip(positions, group_ids)}
    assert len(pairs) == len(set(group_ids)) == len({window for window, _ in pairs})


def test_distinct_words_have_distinct_hashes():
    stems = ["a" * length for length in range(1, 40)] + ["12345678" + "a" * 8 + "b" * 8]
    words = stems + [f"{stem}\x00" for stem in stems] + ["12345678" + "b" * 8 + "a" * 8]
    hashes = Words.of(column([" ".join(words)] * 2)).hashes.reshape(2, -1)
    assert len(set(hashes[0])) == len(words) and (hashes[0] == hashes[1]).all()


def test_extract_letters_lowercases_and_collapses_non_letters():
    codes, offsets = extract_letters(column(["  Élan, 42 VITAL!", None, "...", "é𐐀"]))
    actual = [
        "".join(map(chr, codes[start:end]))
        for start, end in itertools.pairwise(offsets)
    ]
    assert actual == ["élan vital ", "", "", "é𐐨 "]


def test_hash_table_handles_colliding_keys():
    keys = np.arange(100, dtype=np.uint64) << 32
    table = HashTable(64)
    for batch in (slice(0, 30), slice(30, 64)):
        table.put(keys[batch], np.arange(100)[batch])
    assert table.get(keys).tolist() == [*range(64), *[-1] * 36]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sampled_from("abcd"), min_size=1, max_size=20), st.integers(1, 5))
def test_no_group_is_split_between_chunks(keys, size):
    batch = pa.record_batch({"key": sorted(keys)})
    chunks = (batch[start : start + size] for start in range(0, len(keys), size))
    regrouped = [
        chunk["key"].to_pylist() for chunk in align_chunks_to_groups(chunks, "key")
    ]
    assert sum(regrouped, []) == sorted(keys) and all(regrouped)
    assert sum(len(set(chunk)) for chunk in regrouped) == len(set(keys))


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 4))
def test_shingle_sets_are_exact(texts, width):
    expected = [plain.get_shingles(text, width) for text in texts]
    shingle_sets = hyperminhash.ShingleSets(column(texts), width)
    sizes, _ = hyperminhash.sketch(column(texts), width)
    assert shingle_sets.sizes.tolist() == sizes.tolist() == list(map(len, expected))
    overlaps = shingle_sets.overlaps(0, np.arange(len(texts)))
    assert overlaps.tolist() == [len(expected[0] & other) for other in expected]


def build_sketch_pairs(
    n_shared: int, n_unique: int, pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    texts = [
        " ".join(
            [f"{pair}-{n}" for n in range(n_shared)]
            + [f"{pair}{side}{n}" for n in range(n_unique)]
        )
        for side in "lr"
        for pair in range(pairs)
    ]
    sizes, registers = hyperminhash.sketch(column(texts), 1)
    return registers.reshape(2, pairs, -1), sizes.reshape(2, pairs)


@pytest.mark.parametrize("own", [1, 5, 200])
def test_threshold_pairs_share_lsh_band_and_have_accurate_jaccard_estimates(own):
    registers, sizes = build_sketch_pairs(8 * own, own, pairs=400)
    estimates, _ = hyperminhash.estimate_jaccard(*registers, *sizes)
    assert abs(estimates.mean() - 0.8) < 0.01 and estimates.min() > 0.69
    assert (
        np.equal(*registers)[:, :252].reshape(-1, 42, 6).all(axis=2).any(axis=1).all()
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers, sizes = build_sketch_pairs(0, 1000, pairs=120)
    observed = (registers[0][:, None] == registers[1]).sum(axis=2).mean()
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(*sizes)[0], rel=0.2
    )


@pytest.mark.parametrize("k", [1, 7, 500])
def test_block_max_index_matches_brute_force_top_k(k):
    rng = np.random.default_rng(0)
    # Small integer weights produce many exact ties.
    dense = rng.integers(1, 4, (340, 25)) * (rng.random((340, 25)) < 0.1)
    sparse = SparseRows(
        lengths_to_offsets((dense > 0).sum(1)),
        dense.nonzero()[1],
        dense[dense > 0] * 1.0,
    )
    index = BlockMaxIndex(sparse.take(np.arange(300)), 25, block_rows=16)
    rows, scores = index.nearest(sparse.take(np.arange(300, 340)), k)
    for actual_rows, actual_scores, products in zip(
        rows, scores, dense[300:] @ dense[:300].T
    ):
        top_k = [
            row for row in np.argsort(-products, kind="stable")[:k] if products[row]
        ]
        assert actual_rows.tolist() == top_k + [-1] * (k - len(top_k))
        assert actual_scores[: len(top_k)].tolist() == products[top_k].tolist()


def test_kd_tree_prunes_most_leaves_in_low_dimensions(monkeypatch):
    points = np.random.default_rng(0).integers(-1000, 1000, (4096, 3))
    tree = KDTree.build(np.arange(4096), points, 16)
    query_counts = []
    score_leaf = KDTree._score_leaf

    def spy_score_leaf(self, node, queries):
        query_counts.append(len(queries))
        return score_leaf(self, node, queries)

    monkeypatch.setattr(KDTree, "_score_leaf", spy_score_leaf)
    _, ids, _ = tree.search(points[:50], np.full(50, -1), np.full(50, LOWEST), 3)
    expected = np.argsort(-points[:50] @ points.T, axis=1, kind="stable")[:, :3]
    assert ids.tolist() == expected.ravel().tolist()
    assert sum(query_counts) < 0.05 * 50 * 256


def test_crf_inference_matches_brute_force():
    rng = np.random.default_rng(0)
    labellings = np.array(list(itertools.product([0, 1], repeat=6)))
    transition_ids = 2 * labellings[:, :-1] + labellings[:, 1:]
    for _ in range(30):
        model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(6, 3))
        scores = labellings @ features @ model.weights + model.transitions.ravel()[
            transition_ids
        ].sum(1)
        decoded = model.decode(np.vstack([features] * 2), np.array([0, 6, 6, 12]))
        assert decoded.tolist() == 2 * labellings[scores.argmax()].tolist()

        probs = np.exp(scores) / np.exp(scores).sum()
        marginals, transition_counts = model.marginals(features[:, None])
        assert marginals[:, 0] == pytest.approx(probs @ labellings)
        assert transition_counts.ravel() == pytest.approx(
            np.bincount(transition_ids.ravel(), probs.repeat(5))
        )


def test_fitted_crf_outperforms_thresholding_noisy_feature():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random((40, 100)) < 0.05, axis=0) % 2
    features = np.stack(
        [np.ones(labels.shape), labels + rng.normal(0, 0.8, labels.shape)], axis=2
    )
    flat_features = features.swapaxes(0, 1).reshape(-1, 2)
    decoded = fit_crf(features, labels).decode(flat_features, np.arange(0, 4001, 40))
    assert ((flat_features[:, 1] > 0.5) == labels.T.ravel()).mean() < 0.78
    assert (decoded == labels.T.ravel()).mean() > 0.88


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
def test_bin_plan_packs_each_item_once_and_fit_is_optimal(counts):
    histogram = np.array([0, *counts])
    packed_counts = np.zeros_like(histogram)
    for pattern, repeats in patterns.plan_bins(histogram).items():
        assert 0 < sum(pattern) <= len(counts) and repeats > 0
        np.add.at(packed_counts, list(pattern), repeats)
    assert packed_counts.tolist() == histogram.tolist()

    # KKT conditions: no pattern can reduce the error, and patterns in use have zero gradient.
    exact_fits = patterns.exact_fit_patterns(histogram)
    repeats = patterns.fit_repeats(exact_fits, histogram)
    fitted_counts = np.bincount(exact_fits.ravel(), repeats.repeat(3), len(histogram))
    neg_gradient = ((histogram - fitted_counts) * np.arange(len(histogram)))[
        exact_fits
    ].sum(1) / max(*counts, 1)
    assert (
        (repeats >= 0).all()
        and (neg_gradient < 1e-6).all()
        and (neg_gradient[repeats > 0] > -1e-6).all()
    )


def test_pattern_packing_uses_fewer_bins_than_best_fit_decreasing():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert patterns.best_fit_decreasing(histogram).total() == 700
    assert patterns.plan_bins(histogram) == {(4, 3, 3): 600}
