"""Connected components of a graph that is held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id in each node's component: ``id``, ``label``.

    ``links`` has ``src`` and ``dst`` of one orderable type; direction, repeats
    and self-links do not matter, and nodes without links are not returned.
    Each round gives every node the smallest label among its neighbours and
    then the label of its own label, so a chain takes a number of rounds that
    grows with the logarithm of its length.  The loop ends when no label
    changes.  Neighbours are reduced to a minimum before each shuffle, so a
    node with very many links costs one row per task, and labels are written
    each round, so a lost executor repeats at most the current round.
    """
    links = links.where(F.col("src") != F.col("dst"))
    both = saved(links.select("src", "dst").union(links.select("dst", "src")).distinct(), "links")
    labels = saved(both.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("near"))
                   .select("id", F.least("id", "near").alias("label"), F.lit(True).alias("moved")), "labels")
    while not labels.where("moved").isEmpty():
        near = (both.join(labels.select(F.col("id").alias("src"), "label"), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("near")))
        offered = labels.select("id", "label").join(near, "id").select(
            "id", "label", F.least("label", "near").alias("offer"))
        jump = labels.select(F.col("id").alias("offer"), F.col("label").alias("beyond"))
        labels = saved(offered.join(jump, "offer").select(
            "id", F.least("offer", "beyond").alias("label"),
            (F.least("offer", "beyond") < F.col("label")).alias("moved")), "labels")
    return labels.select("id", "label")
