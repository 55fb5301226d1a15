import random

import pytest

from rinkcast.llm.components import components
from rinkcast.sources.tables import small_table
from tests.llm.corpus import brute_force_components
from tests.support import assert_rows


@pytest.mark.parametrize("large", [False, True])
def test_components_match_brute_force_at_any_size(
    spark, request, monkeypatch, configure, large
):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("rinkcast.llm.components.LINKS_AT_ONCE", 20)
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(2)
    chain_edges = [(node, node + 1) for node in range(24)]
    star_edges = [(150, node) for node in range(100, 200)]
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(70)
    ]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges, (400, 400)]
    labels = brute_force_components(
        range(401), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    result_df = components(small_table(spark, edges, "a long, b long").repartition(4))
    assert_rows(result_df, [(node, labels[node]) for node in set().union(*edges)])


def test_empty_edge_list_returns_no_components(spark):
    assert components(spark.range(0).selectExpr("id AS a", "id AS b")).isEmpty()
