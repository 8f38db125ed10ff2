"""Connected components of a graph of any shape, by alternating stars.

Edges are rewritten until each component is a star around its smallest node: first every node hangs its
larger neighbours on its smallest one, then every node hangs itself and its smaller neighbours on its
smallest one. Each round shortens all paths at once, so chains of any length settle in few rounds, and
the loop ends only when a round changes nothing. Every round is written as Parquet to the shared folder,
which keeps lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.session import new_work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge; component is the smallest node connected to it.

    ``edges`` has two columns of one type, in any direction; nulls and loops are left out.
    """
    spark = edges.sparkSession
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before = None
    while True:
        path = new_work_dir(spark, "components")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == before or not now[0]:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
        before = now
        edges = _small_star(_large_star(edges).distinct()).distinct()


def shared_key_components(pairs: DataFrame, nodes: DataFrame, node: str, key: str) -> DataFrame:
    """(node, component): component is the smallest node reachable through shared keys.

    ``pairs`` holds (node, key) links; ``nodes`` every node to label. A node without links is its own
    component. A key shared by many nodes costs one edge per node, never their pairs.
    """
    least = pairs.groupBy(key).agg(F.min(node).alias("least"))
    labels = component_labels(pairs.join(least, key).select(node, "least")).withColumnRenamed("node", node)
    return nodes.select(node).distinct().join(labels, node, "left").withColumn("component", F.coalesce("component", node))
