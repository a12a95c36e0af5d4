"""Connected components of an edge list, without collecting any component on one machine."""

from pyspark.sql import DataFrame

from matchform.llm.staging import Staging
from matchform.operators.rows import summarize
from matchform.operators.skew import lookup


def find_connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Rewrite edges from ``node`` to a smaller ``root`` to point at each component's minimum node.

    Alternates large-star and small-star steps (Kiveris, Lattanzi, Mirrokni, Rastogi and
    Vassilvitskii, 2014), so even long chains converge quickly. Neither step grows the edge count.
    """
    while True:
        edges = staging.table(edges.filter("node != root").distinct())
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, other)"
        )
        node_stats = staging.table(
            summarize(
                symmetric_edges,
                ["node"],
                smallest="min(least(node, other))",
                degree="count(*)",
            )
        )
        if node_stats.filter("smallest < node AND degree > 1").isEmpty():
            return edges
        larger_neighbors = lookup(
            symmetric_edges.filter("other > node"), node_stats, ["node"]
        )
        edges = staging.table(
            larger_neighbors.selectExpr("other AS node", "smallest AS root").distinct()
        )
        min_roots = summarize(edges, ["node"], smallest="min(root)")
        edges = lookup(edges, min_roots, ["node"]).selectExpr(
            "if(root = smallest, node, root) AS node", "smallest AS root"
        )
