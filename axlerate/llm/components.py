"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlerate.sinks.files import stage_table

#: Files that a table of links may have on any cluster; more where more tasks run at once.
FILES = 32


def _store(links: DataFrame, name: str) -> DataFrame:
    """Writes each link once, in few files: a tiny one for every shuffle partition takes longer than its rows."""
    return stage_table(links.distinct().coalesce(max(FILES, 2 * links.sparkSession.sparkContext.defaultParallelism)), name)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Moves the links of each node to the smallest node it knows: those to larger nodes, or those to smaller ones."""
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = links.join(lowest, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b")


def _downward(links: DataFrame) -> DataFrame:
    """Turns each link to lead from its larger to its smaller node."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")


def _are_stars(links: DataFrame) -> bool:
    """Whether each node links to one smaller node alone, which links to no other."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where("up > 1 or (up = 1 and least = 0)").isEmpty()


def _components(links: DataFrame) -> DataFrame:
    """doc_id and component_id for stored links that all lead downward."""
    while not _are_stars(links):
        links = _store(_star(_star(links, True), False), "links")
    return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))


def connected_components(links: DataFrame) -> DataFrame:
    """doc_id and component_id, the smallest id reachable, for every node but those smallest ones.

    ``links`` has the columns a and b; links of a node to itself count for nothing. Each round
    writes its links to the shared folder. The rounds end when every node links to the
    smallest of its component alone.
    """
    return _components(_store(_downward(links), "links"))


def add_links(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels that ``connected_components`` gives once further links (a, b) are there.

    Only the components that the links connect are searched anew, as one node each.
    """
    for side in "ab":
        of_side = labels.select(F.col("doc_id").alias(side), F.col("component_id").alias(f"{side}_in"))
        links = links.join(of_side, side, "left").withColumn(side, F.coalesce(f"{side}_in", side)).drop(f"{side}_in")
    links = _store(_downward(links), "component-links")
    if links.isEmpty():
        return labels
    moved = _components(links)
    into = moved.select(F.col("doc_id").alias("component_id"), F.col("component_id").alias("into"))
    known = labels.join(into, "component_id", "left").select("doc_id", F.coalesce("into", "component_id").alias("component_id"))
    return stage_table(known.unionByName(moved), "labels")
