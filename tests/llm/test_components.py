import random
from itertools import pairwise

import pytest

from forecourt.llm import components
from tests.support import make_df, values


@pytest.mark.parametrize("links_at_once", [5, 1 << 20])
def test_finds_roots_of_chain_star_and_fan_in_components(
    spark, monkeypatch, links_at_once
):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", links_at_once)
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((100, leaf) for leaf in range(101, 400)),
        *((999, parent) for parent in range(900, 999)),
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        actual = values(
            components.find_component_roots(
                make_df(spark, [*edges, edges[0], (7, 7)], "source long, target long")
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == [
        (node, nodes[0])
        for nodes in (range(40), range(100, 400), range(900, 1000))
        for node in nodes
    ]
