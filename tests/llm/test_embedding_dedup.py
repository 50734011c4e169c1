import numpy as np
import pytest

from forecourt.llm import embedding_dedup, frames
from forecourt.llm.arrays import union_components
from forecourt.llm.embedding_dedup import embedding_duplicates
from forecourt.llm.quantiser import Quantiser, l2_normalise
from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns
from tests.support import make_df, values

SCHEMA = "vec_id long, embedding array<float>"


def rotate_vectors(vectors: np.ndarray, cosines: np.ndarray, rng) -> np.ndarray:
    vectors = l2_normalise(vectors)
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def search_and_brute_force(spark, vectors: np.ndarray, **options):
    vectors = vectors.astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return (
        collect_sorted_by_id(
            embedding_duplicates(
                make_df(spark, list(enumerate(vectors.tolist())), SCHEMA), **options
            )
        ),
        adjacency,
    )


@pytest.mark.parametrize(
    "options", [{}, {"sample_rows": 400}], ids=["default", "more lists than centroids"]
)
def test_recall_of_pairs_near_similarity_threshold(spark, options):
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((2500, 64))
    rotated = rotate_vectors(originals, rng.uniform(0.895, 0.91, len(originals)), rng)
    rows, adjacency = search_and_brute_force(
        spark, np.concatenate([originals, rotated]), **options
    )
    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.98 * adjacency.sum()


def test_tiled_search_matches_brute_force_on_clusters_chains_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_MEMBERS", 40)
    monkeypatch.setattr(embedding_dedup, "_BLOCK_PROBES", 150)
    monkeypatch.setattr(frames, "_HOT_KEY_ROWS", 20)
    rng = np.random.default_rng(2)
    dense_cluster = rotate_vectors(np.ones((200, 16)), rng.uniform(0.99, 1, 200), rng)
    angles = np.arange(12) * 0.3
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 14))
    )
    vector_groups = [
        rng.standard_normal((200, 16)),
        dense_cluster,
        chain,
        np.repeat(chain[:2], 30, axis=0),
    ]
    rows, adjacency = search_and_brute_force(
        spark, rng.permutation(np.concatenate(vector_groups))
    )
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in rows] == union_components(
        np.arange(len(rows)), *np.nonzero(adjacency)
    ).tolist()


def test_distance_error_is_bounded_by_quantisation_error():
    vectors = l2_normalise(np.random.default_rng(3).standard_normal((3000, 30)))
    quantiser = Quantiser(vectors, lists=4)
    members = vectors[quantiser.probes(vectors, 1)[:, 0] == 2]
    codes, errors = quantiser.encode(members, np.full(len(members), 2))
    exact_distances = np.linalg.norm(members[:, None] - vectors[:50], axis=2)
    assert (
        np.abs(quantiser.distances(vectors[:50], 2, codes) - exact_distances)
        <= errors[:, None] + 1e-3
    ).all()
    assert errors.mean() < 0.35


def test_small_training_sample_spreads_vectors_across_inverted_lists():
    vectors = l2_normalise(np.random.default_rng(4).standard_normal((50_000, 32)))
    quantiser = Quantiser(vectors[:1024], lists=1024)
    assert quantiser.list_count == 1024
    probes = quantiser.probes(vectors, 5)
    assert np.bincount(probes[:, 0]).max() < len(vectors) / 200

    distances = np.linalg.norm(
        vectors[:200, None] - quantiser.centres(np.arange(1024)), axis=2
    )
    nearest_distances = np.sort(distances, axis=1)[:, :5]
    np.testing.assert_allclose(
        np.take_along_axis(distances, probes[:200], axis=1),
        nearest_distances,
        atol=1e-5,
    )


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [3.0, 1.0, None],
        [3.0, 1.0, nan],
        [3.0, 1.0, inf],
        [3.0, 1.0, -inf],
    ] * 2
    rows = [
        (1, [3.0, 1.0, 0.0]),
        (1, [3.0, 1.0, 0.0]),
        (2, [3.0, 0.0, 1.0]),
        (3, [3 * 2.0**900, 2.0**900, -0.0]),
    ]
    rows += [
        (4, [3.0, 1.0]),
        (5, [7.0]),
        (6, [1e-300]),
        (None, [3.0, 1.0, 0.0]),
        *enumerate(invalid, 10),
    ]
    vectors = with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>"),
        "id",
        "vector",
        "n_links",
    )
    assert values(embedding_duplicates(vectors)) == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 24)),
    ]
    assert embedding_duplicates(make_df(spark, [], SCHEMA)).collect() == []
