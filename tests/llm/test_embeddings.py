import math

import numpy as np
import pyarrow as pa
import pytest

from stintworks.llm.binary_codes import learn_index, learn_rotation, normalise_rows
from stintworks.llm.embeddings import (
    count_links_brute_force,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import find_components, make_df


def table(spark, rows):
    return make_df(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


def rotate_vectors(vectors, cosine, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalise_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors, labels):
    unit_vectors = normalise_rows(vectors.astype(np.float32).astype(float))
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def test_rotation_is_orthogonal_and_reduces_quantisation_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 64)) * np.linspace(3, 0.2, 64)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    assert np.allclose(rotation.T @ rotation, np.eye(64))
    assert (
        np.abs(points @ rotation).sum() > 1.02 * np.abs(points @ random_rotation).sum()
    )


def test_bits_are_balanced_for_vectors_with_nonzero_mean():
    sample = normalise_rows(np.random.default_rng(1).normal(size=(2000, 96)) + 0.5)
    codes = learn_index(sample, 0.93, 0.99, substring_bits=10).encode(sample)
    bit_means = np.stack([codes >> bit & 1 for bit in range(10)]).mean(axis=1)
    assert 0.4 < bit_means.min() and bit_means.max() < 0.6


@pytest.mark.parametrize("width, lean", [(64, 0), (200, 1.5)])
def test_high_recall_at_threshold_without_false_positives(spark, width, lean):
    rng = np.random.default_rng(2)
    base_vectors = normalise_rows(rng.normal(size=(600, width)) + lean)
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors, 0.9305, rng),
            rotate_vectors(base_vectors, 0.9295, rng),
        ]
    )
    labels = np.tile(np.arange(600) % 3, 3)
    df = table(
        spark, zip(range(1800), vectors * rng.uniform(0.1, 9, (1800, 1)), labels)
    )
    actual = (
        find_near_duplicate_vectors(df, sample_rows=500).orderBy("vec_id").toPandas()
    )
    expected_counts = brute_force_adjacency(vectors, labels).sum(axis=1)
    assert (actual.n_links <= expected_counts).all()
    assert actual.n_links.sum() >= 0.97 * expected_counts.sum() > 1000

    link_counts_df = count_links_brute_force(
        df.where("vec_id % 100 = 0"), df, block_size=300
    )
    assert dict(link_counts_df.collect()) == {
        vec_id: expected_counts[vec_id] for vec_id in range(0, 1800, 100)
    }


def test_counts_large_cluster_of_near_and_exact_duplicates_in_blocks(spark):
    rng = np.random.default_rng(3)
    centre = np.repeat(normalise_rows(rng.normal(size=(1, 32))), 150, axis=0)
    vectors = np.vstack(
        [rng.normal(size=(200, 32)), rotate_vectors(centre, 0.998, rng), centre]
    )
    adjacency = brute_force_adjacency(vectors, np.zeros(500))
    components = find_components(range(500), np.argwhere(adjacency).tolist())
    df = table(spark, zip(range(500), vectors, [0] * 500))
    assert sorted(find_near_duplicate_vectors(df, block_size=64).collect()) == [
        (
            vec_id,
            adjacency[vec_id].sum(),
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in components
    ]


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unlinked_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unlinked_rows += [
        (20, [1, 2], None),
        (21, [1, 2], None),
        (22, [1, 2], 2),
        (23, [1, 2, 0], 1),
    ]
    linked_rows = [
        (31, [1, 2], 1),
        (31, [1, 2], 1),
        (30, [3e37, 6.1e37], 1),
        (41, [5], 1),
        (40, [2], 1),
    ]
    actual = find_near_duplicate_vectors(
        table(spark, unlinked_rows + linked_rows)
    ).collect()
    assert sorted(actual) == [
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in unlinked_rows),
        *[(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)],
        *[(40, 1, 40, True), (41, 1, 40, False)],
    ]
