"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (``a``, ``b``: integers); the component is one of its nodes.

    Every node takes the smallest number among itself and its neighbours, links
    are redrawn between the numbers taken, and so on until none is left. With
    evenly spread numbers, such as hashes, this takes a few rounds. A node with
    very many links is combined within each task before any exchange.
    """
    links = materialize(links.filter("a <> b").select("a", "b").distinct(), "links")
    steps = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("from"), F.least("a", "b").alias("to")), "steps")
        steps.append(step)
        ends = links.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b")
        links = materialize(ends.filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps[0].toDF("node", "component")
    for step in steps[1:]:
        labels = labels.join(step.withColumnRenamed("from", "component"), "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return materialize(labels, "components") if len(steps) > 1 else labels
