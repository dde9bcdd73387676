"""Place documents on shards with a hierarchical weighted hash tree.

The tree has regions, racks and shards. A document descends it: at each level
every child draws a straw from the document's id and its own name, stretched by
the weight below it, and the longest wins. A draw depends on no other child, so
a change of weight moves documents only between the changed child and the rest
of its level, and leaves subtrees with unchanged weights as they are.
"""

from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordfold.session import cut_lineage


@dataclass(frozen=True)
class Node:
    """A shard, or a rack or region with the nodes below it.

    ``name`` must be unique among its siblings. Only shards have a ``weight`` and a ``shard``
    number of their own.
    """

    name: str
    children: tuple["Node", ...] = ()
    own_weight: float = field(default=1.0)
    shard: int = -1

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def even_tree(regions: int, racks: int, shards: int) -> Node:
    """A tree of equal regions, each with so many racks of so many shards, all of weight 1."""
    numbers = iter(range(regions * racks * shards))
    return Node(
        "root",
        tuple(
            Node(
                f"region{i}",
                tuple(Node(f"rack{j}", tuple(Node(f"shard{n}", shard=n) for n in islice(numbers, shards))) for j in range(racks)),
            )
            for i in range(regions)
        ),
    )


def grown(tree: Node, shard: int) -> Node:
    """The tree with one more shard, in a region of its own.

    No weight inside the other regions changes, so documents move only to the new shard.
    """
    return Node(tree.name, (*tree.children, Node(f"region of shard{shard}", (Node(f"shard{shard}", shard=shard),))))


def shard_of(key: Column, tree: Node, path: str = "") -> Column:
    """The number of the shard at which a key's descent ends."""
    path = f"{path}/{tree.name}"
    if not tree.children:
        return F.lit(tree.shard)
    below = [child for child in tree.children if child.weight > 0]
    if not below:
        raise ValueError(f"nothing below {path} has a weight")
    if len(below) == 1:
        return shard_of(key, below[0], path)

    def straw(child: Node) -> Column:
        # 52 bits as a number between 0 and 1, both excluded.
        drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{child.name}")), 12)
        return F.log((drawn + 0.5) / F.lit(2.0**52)) / F.lit(child.weight)

    straws = [straw(child) for child in below]
    longest = F.greatest(*straws)
    places = [(straws[i] == longest, shard_of(key, child, path)) for i, child in enumerate(below)]
    return reduce(lambda rest, place: F.when(place[0], place[1]).otherwise(rest), reversed(places[:-1]), places[-1][1])


def number_rows(rows: DataFrame, by: str) -> DataFrame:
    """Add ``slot``: the rows' numbers within each value of ``by``, from 0 without gaps.

    The rows are written once, so that their order is fixed. Then each stored part counts its
    rows per value, and every row's number is that of the parts before plus its own place. No
    value's rows meet in one task.
    """
    rows = rows.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
    rows = cut_lineage(rows)
    counts = rows.groupBy(by, "part").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(by).orderBy("part")) - F.col("n")
    counts = counts.select(by, "part", earlier.alias("earlier"))
    own = F.row_number().over(Window.partitionBy(by, "part").orderBy("place")) - 1
    rows = rows.withColumn("own", own).join(counts, [by, "part"])
    return rows.withColumn("slot", F.col("own") + F.col("earlier")).drop("part", "place", "own", "earlier")


def shard_documents(docs: DataFrame, tree: Node, larger: Node | None = None) -> DataFrame:
    """Place documents on the shards of ``tree`` by their ids.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``size`` (UTF-8 bytes of the text
    plus 1), ``text_crc32`` (of the UTF-8 bytes), ``shard``, ``grown_shard`` (the shard in
    ``larger``, or null without it) and ``slot`` (the document's number within its shard, from 0
    without gaps). A null text counts as empty. Rows with equal ids share a shard, as do all rows
    without one.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        (shard_of(key, larger) if larger else F.lit(None).cast("int")).alias("grown_shard"),
    )
    return number_rows(placed, "shard")
