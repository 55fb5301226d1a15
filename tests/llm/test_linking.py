from rinkcast.llm import linking
from tests.support import assert_rows


def test_blocks_are_compared_in_multiple_passes_without_losing_links(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(linking, "LEAST_BLOCKS_AT_ONCE", 20)
    original_compare = linking._compare
    shuffle_row_counts = []

    def compare_spy(tiles, comparer):
        shuffle_row_counts.append(tiles.count())
        return original_compare(tiles, comparer)

    def match_by_pair_id(rows):
        pair_ids = rows["node"].to_numpy() // 2
        return lambda left, right: pair_ids[left] == pair_ids[right]

    monkeypatch.setattr(linking, "_compare", compare_spy)
    nodes = spark.range(96).toDF("node")
    members = linking.drop_singleton_groups(
        nodes.selectExpr("0L AS group", "node", "1 AS weight")
    )
    links = linking.link_groups(members, nodes, match_by_pair_id)
    pairs = links.selectExpr("least(root, to)", "greatest(root, to)").distinct()
    assert_rows(pairs, [(node, node + 1) for node in range(0, 96, 2)])
    assert max(shuffle_row_counts[1:]) < 0.6 * sum(shuffle_row_counts[1:])
