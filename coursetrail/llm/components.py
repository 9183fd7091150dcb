"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail.llm.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that links lead to.

    Each round hands every id the smallest label among its neighbours, then the label of that
    label, so long chains shrink by halves. It ends when no label changes.
    """
    links = links.where("a <> b")
    both = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near")))
        hooked = labels.join(near, labels["id"] == near["a"]).select("id", "component", F.least("component", "near").alias("low"))
        # A label's own holder may have found a smaller one; so may others that hold the same label.
        found = hooked.groupBy("component").agg(F.min("low").alias("lowest"))
        step = hooked.join(found, "component").select("id", "component", F.least("low", "lowest").alias("next"))
        step = written(step, "labels")
        changed = step.where("next <> component").limit(1).count()
        labels = step.select("id", F.col("next").alias("component"))
        if not changed:
            return labels
