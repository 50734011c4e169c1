"""Compare the graph and least-squares operators with dense linear algebra reference implementations."""

import random
from datetime import date

import numpy as np
import pytest

from forecourt.operators.graph import page_rank, with_component
from tests.support import make_df, values


def dense_page_rank(edges: list[tuple], damping: float = 0.85) -> dict:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition_matrix.T,
                np.full(len(nodes), 1 - damping),
            ),
        )
    )


def dense_levels(observations: list[tuple]) -> dict:
    """Return unit levels from the least-squares fit with the smallest sum of squared day effects over all observations."""
    units, days, targets = map(np.array, zip(*observations))
    unit_design, day_design = (
        (labels[:, None] == np.unique(labels)).astype(float) for labels in (units, days)
    )
    day_design /= np.sqrt(day_design.sum(axis=0))
    unit_pinv = np.linalg.pinv(unit_design)
    u, singular_values, vt = np.linalg.svd(
        day_design - unit_design @ (unit_pinv @ day_design), full_matrices=False
    )
    is_nonzero = singular_values > 1e-8
    day_effects = vt[is_nonzero].T @ (
        u[:, is_nonzero].T @ targets / singular_values[is_nonzero]
    )
    return dict(zip(np.unique(units), unit_pinv @ (targets - day_design @ day_effects)))


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    edges = (
        [(node + 1, node) for node in range(199)]
        + [(200, node) for node in range(200, 260)]
        + [(0, 1), (270, 270)]
    )
    components_df = with_component(
        spark.range(280), "id", make_df(spark, edges, "source bigint, target bigint")
    )
    nodes_by_component = {}
    for node, component in values(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert list(nodes_by_component.values()) == [
        list(range(200)),
        list(range(200, 260)),
        *([node] for node in range(260, 280)),
    ]


def make_edges() -> list[tuple]:
    rng = random.Random(1)
    pairs = {(rng.randrange(25), rng.choice([0, rng.randrange(30)])) for _ in range(80)}
    disconnected_edges = [(40, 41, 1), (41, 40, 5), (42, 43, 1)]
    return [
        (source, target, rng.randint(1, 9)) for source, target in pairs
    ] + disconnected_edges


def test_page_rank_when_each_component_fits_in_one_block(spark):
    edges = make_edges()
    scores_df = page_rank(make_df(spark, edges, "source int, target int, weight int"))
    assert dict(scores_df.collect()) == pytest.approx(dense_page_rank(edges), abs=1e-9)


def test_page_rank_when_component_spans_multiple_blocks(spark):
    # A low damping factor needs fewer exchanges between blocks, which keeps the test fast.
    edges, damping = make_edges(), 0.2
    scores_df = page_rank(
        make_df(spark, edges, "source int, target int, weight int"),
        damping,
        edges_per_block=10,
    )
    assert dict(scores_df.collect()) == pytest.approx(
        dense_page_rank(edges, damping), abs=1e-9
    )
