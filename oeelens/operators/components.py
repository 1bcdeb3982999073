"""Connected components of a large set of links, as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeelens.session import materialize


def _distinct_links(high, low, links: DataFrame) -> DataFrame:
    return links.select(high.alias("high"), low.alias("low")).where("high <> low").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Move every node's larger neighbours to its smallest one."""
    both = links.union(links.select("low", "high")).toDF("node", "near")
    smallest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
    moved = links.join(smallest, F.col("low") == F.col("node"))
    return _distinct_links(F.col("high"), F.col("root"), moved)


def _small_star(links: DataFrame) -> DataFrame:
    """Move every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(smallest.withColumnRenamed("high", "node"), F.col("high") == F.col("node"))
    pairs = moved.select("low", "root").union(smallest.select("high", "root")).toDF("node", "root")
    return _distinct_links(F.col("node"), F.col("root"), pairs)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for each node of ``links``.

    ``links`` holds two columns of one type, numbers or texts, without nulls; direction, repeats and self-links don't matter.
    Nodes that are their own root are left out. Each round replaces links by links to
    smaller nodes and is checkpointed; the rounds end when a round changes nothing, after
    about the logarithm of the largest component. No node's links are ever gathered.
    """
    a, b = (F.col(name) for name in links.columns)
    links = materialize(_distinct_links(F.greatest(a, b), F.least(a, b), links))
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            return links.toDF("node", "root")
        state = now
        links = materialize(_small_star(_large_star(links)))
