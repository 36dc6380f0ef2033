"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the least node it can reach.

    ``links`` has two long columns, ``a`` and ``b``, without nulls; order, repeats and
    self-links don't matter.  Returns ``node, root`` with one row per node that has a
    link to another one.  An empty table gives an empty result.

    Alternates two steps until nothing changes: every node hands its least neighbour to
    its greater neighbours, then to its smaller ones.  Trees flatten in a logarithmic
    number of rounds, the number of links never grows, and no node's neighbours are
    ever gathered in one place.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _digest(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(low).distinct())
        before, state = state, _digest(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
