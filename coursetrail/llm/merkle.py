"""A manifest that proves, document by document, what a data set holds.

Every document is a leaf. Up to ``FAN_OUT`` neighbouring leaves make a run, whose digest is a node of the next
level, and so on up to one digest for each part of the data set and one root for all. A document's proof is the
list of its siblings on the way up: whoever has the root can check a single document without the others.

Proofs come from pointer jumping. Every node starts with its parent and the siblings it meets there. Each round
joins the nodes with themselves: a node takes over its ancestor's siblings and its ancestor's ancestor, so the
distance doubles, and a tree of 20 levels takes five rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail.llm.numbering import numbered
from coursetrail.llm.scratch import written

#: Neighbouring nodes that share a parent.
FAN_OUT = 8
#: The tree over the parts' own roots; the parts' trees count from 0.
TOP = -1


def digest(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, and ``-`` for null.

    The lengths keep apart rows whose values only join up to the same text.
    """
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` and its siblings lead to. It is the data set's root only if the leaf is unchanged."""
    return F.aggregate(siblings, leaf, lambda node, at: digest(F.concat(at["left"], node, at["right"])))


def _siblings(digests: Column, index: Column) -> Column:
    """What member ``index`` (from 0) of a run meets there: the digests on its left and on its right, each joined."""
    return F.array(F.struct(F.concat_ws("", F.slice(digests, F.lit(1), index)).alias("left"),
                            F.concat_ws("", F.slice(digests, index + 2, F.lit(FAN_OUT))).alias("right")))


def _runs(nodes: DataFrame, level: int, carry: Sequence[str]) -> DataFrame:
    """Neighbours among ``nodes`` (tree, size of the tree, position, digest) as the members of their parent on ``level``."""
    parent = F.floor(F.col("position") / FAN_OUT)
    return (nodes.groupBy("tree", "size", parent.alias("parent"))
            .agg(F.sort_array(F.collect_list(F.struct("position", "digest", *carry))).alias("members"))
            .withColumn("above", F.concat_ws("/", "tree", F.lit(level), "parent")))


def _parents(runs: DataFrame) -> DataFrame:
    """The nodes above ``runs``. A tree's only leaf is its root as it is."""
    joined = digest(F.concat_ws("", "members.digest"))
    return runs.select("tree", F.ceil(F.col("size") / FAN_OUT).alias("size"), F.col("parent").alias("position"),
                       F.when(F.col("size") == 1, F.col("members")[0]["digest"]).otherwise(joined).alias("digest"),
                       F.col("above").alias("node"))


def _grow(nodes: DataFrame, level: int, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The steps up from all ``nodes``, which stand on ``level``, and the roots of their trees.

    ``largest`` is the size of the largest tree. A step is (node, above, siblings, level).
    """
    steps, roots = [], nodes.where("size = 1")
    while largest > 1:
        runs = written(_runs(nodes.where("size > 1"), level + 1, ["node"]), "runs")
        each = runs.select("above", F.col("members.digest").alias("digests"), F.posexplode("members").alias("index", "member"))
        steps.append(each.select("member.node", "above", _siblings(F.col("digests"), F.col("index")).alias("siblings"),
                                 F.lit(level).alias("level")))
        nodes, level, largest = _parents(runs), level + 1, -(-largest // FAN_OUT)
        roots = roots.unionByName(nodes.where("size = 1"))
    return steps, roots


def _jump(steps: DataFrame) -> DataFrame:
    """(node, siblings): all siblings of each node up to the root."""
    distance = 1
    while True:
        steps = written(steps, "steps")
        # Only nodes that stand this high can be so far above another: the more nodes point at each, the fewer they are.
        ancestors = steps.where(F.col("level") >= distance).select(
            F.col("node").alias("above"), F.col("siblings").alias("further"), F.col("above").alias("next"))
        if not ancestors.limit(1).count():
            return steps.select("node", "siblings")
        further = F.coalesce("further", F.slice("siblings", 1, 0))
        steps = steps.join(ancestors, "above", "left").select(
            "node", F.col("next").alias("above"), F.concat("siblings", further).alias("siblings"), "level")
        distance *= 2


def prove(leaves: DataFrame, part: str, order: str, carry: Sequence[str] = ()) -> DataFrame:
    """The proof of every row of ``leaves``, whose digests are in column ``leaf``.

    Rows with the same value of ``part`` make a tree of their own, in ascending ``order``. The parts' roots follow each
    other in ascending order too. Nulls come first in both; rows of equal order stand in the order of their digests.
    Returns the columns ``carry`` and ``leaf``, ``siblings`` (from the leaf to the root, the digests on the left and on
    the right), ``subroot`` (the part's root) and ``root``. A part's only leaf is the part's root. No rows give no proofs.
    """
    own = {c: f"_{i}" for i, c in enumerate(carry)}
    leaves = written(leaves.select(F.col(part).alias("part"), F.col(order).alias("order"), F.col("leaf").alias("digest"),
                                   *[F.col(c).alias(n) for c, n in own.items()]), "leaves")
    placed = numbered(leaves, "part", "order", "digest")
    placed = written(placed.withColumnRenamed("position", "place"), "placed")
    parts = placed.groupBy("part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    parts = written(numbered(parts, "part").withColumnRenamed("position", "tree").withColumnRenamed("part", "name"), "parts")
    largest, trees = parts.agg(F.coalesce(F.max("size"), F.lit(0)), F.count(F.lit(1))).first()

    nodes = placed.join(parts, F.col("part").eqNullSafe(F.col("name"))).withColumn("position", F.col("place") - F.col("first"))
    lowest = written(_runs(nodes, 1, list(own.values())), "lowest-runs")
    steps, roots = _grow(_parents(lowest), 1, -(-largest // FAN_OUT))
    subroots = written(roots.select("tree", "digest", "node"), "subroots")
    top = subroots.select(F.lit(TOP).alias("tree"), F.lit(trees).alias("size"), F.col("tree").alias("position"), "digest", "node")
    steps_on_top, root = _grow(top, 1 + len(steps), trees)
    root = root.select("digest").first()

    every = lowest.select("tree", "size", "above", F.col("members.digest").alias("digests"),
                          F.posexplode("members").alias("index", "member"))
    meets = _siblings(F.col("digests"), F.col("index"))
    further = F.slice(meets, 1, 0)
    if steps or steps_on_top:
        steps = reduce(DataFrame.unionByName, steps + steps_on_top)
        paths = _jump(steps).select(F.col("node").alias("above"), F.col("siblings").alias("further"))
        every = (lowest.join(paths, "above", "left")
                 .select("tree", "size", "further", F.col("members.digest").alias("digests"), F.posexplode("members").alias("index", "member")))
        further = F.coalesce("further", further)
    siblings = F.concat(F.when(F.col("size") > 1, meets).otherwise(F.slice(meets, 1, 0)), further)
    return every.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        *[F.col(f"member.{n}").alias(c) for c, n in own.items()], F.col("member.digest").alias("leaf"),
        siblings.alias("siblings"), "subroot", F.lit(root and root.digest).cast("string").alias("root"))
