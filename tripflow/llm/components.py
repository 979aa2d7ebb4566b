"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tripflow.llm.frames import store


def find_component_roots(edge_list: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. Each iteration picks every node's smallest neighbor as its
    parent, redirects the parent edge to the grandparent, and redirects other edges to the parents
    of their endpoints, until every component is a star. The edge count never grows, and path
    lengths halve. Each iteration is materialized in ``checkpoint_dir``, so losing an executor only
    requires recomputing part of one iteration.
    """
    src, dst = edge_list.columns
    edges = store(
        edge_list.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )
        .filter(col("node") != col("root"))
        .distinct(),
        checkpoint_dir,
    )
    while True:
        parents = store(
            edges.groupBy("node").agg(F.min("root").alias("parent")), checkpoint_dir
        )
        new_src = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        new_dst = coalesce("grandparent", "root")
        has_changed = (new_src != col("node")) | (new_dst != col("root"))
        updated_edges = store(
            edges.join(parents, "node")
            .join(parents.toDF("root", "grandparent"), "root", "left")
            .filter(new_src != new_dst)
            .select(greatest(new_src, new_dst), least(new_src, new_dst), has_changed)
            .toDF("node", "root", "moved")
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved")),
            checkpoint_dir,
        )
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges
