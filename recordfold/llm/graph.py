"""Connected components of a graph held as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.session import cut_lineage

EDGES_PER_TASK = 100_000


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them.

    With ``larger_only`` a node passes on only neighbours larger than itself,
    otherwise only smaller ones and itself.
    """
    both = edges.union(edges.select("v", "u")) if larger_only else edges
    least = both.groupBy("u").agg(F.min("v").alias("least"))
    least = least.select("u", F.least("u", "least").alias("least"))
    hung = both.join(least, "u")
    if larger_only:
        hung = hung.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        own = least.select("u", F.col("least").alias("v"))
        hung = hung.select(F.col("v").alias("u"), F.col("least").alias("v")).union(own)
    return hung.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Name each node's component by its smallest node.

    ``edges`` has columns ``u`` and ``v`` of one sortable type. Returns ``node``
    and ``component`` for every node with an edge to another node; edges with a
    null end or from a node to itself are ignored. Rounds of large and small
    stars shorten all paths until each component is one star; the number of
    rounds grows with the logarithm of the longest path. No group of
    neighbours is ever gathered in one place.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = cut_lineage(edges.where("u > v").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        # Every task leaves files behind in each round, so a small graph gets few tasks.
        tasks = 8 + state[0] // EDGES_PER_TASK
        hung = _stars(edges.coalesce(tasks), larger_only=True).coalesce(tasks)
        edges = cut_lineage(_stars(hung, larger_only=False).coalesce(tasks))
