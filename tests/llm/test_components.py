from tests.comparison import sorted_rows
from tests.llm.corpora import reference_connected_components
from winnowry.llm.components import connected_components


def test_star_and_chain_across_partitions_match_brute_force(spark, no_broadcasts):
    edges = [(leaf, 20) for leaf in range(21, 400)] + [
        (node, node + 1) for node in range(14, 20)
    ]
    edges += [(1, 2), (2, 1), (1, 2), (3, 3)]
    edges_df = spark.createDataFrame(edges, "left long, right long").repartition(6)
    roots = enumerate(reference_connected_components(400, edges))
    assert sorted_rows(connected_components(edges_df)) == [
        (n, root) for n, root in roots if n != root
    ]
