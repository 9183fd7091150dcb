"""Prepared name suggestions, so that the first keystrokes of a search need no search through all names.

Two or three typed characters match a large share of all names, and everybody types them. Their answers are
therefore worked out once per warehouse version and looked up; longer texts go to the autocomplete reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.functions import full_name
from coursetrail.functions.text import fold, fold_text
from coursetrail.plans.reports import SUGGESTIONS
from coursetrail.sources.warehouse import Warehouse

#: Lengths of the texts that get an entry.
SHORTEST, LONGEST = 2, 3


def _short_texts(name: Column) -> Column:
    """Every distinct run of two or three characters of a folded name, but for those with wildcards."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    pieces = F.flatten(F.transform(starts, lambda i: F.array(*[F.substring(name, i, F.lit(n)) for n in range(SHORTEST, LONGEST + 1)])))
    return F.array_distinct(F.filter(pieces, lambda p: (F.length(p) >= SHORTEST) & ~p.rlike(r"[%_\\]")))


def suggestion_table(wh: Warehouse, limit: int = SUGGESTIONS) -> DataFrame:
    """(kind, text, matches, ids, names) for every text of two or three characters that a name contains.

    kind is 'user' or 'course'; matches counts the names with the text, and ids and names are the first ``limit`` of
    them by id. A common text is cut down to ``limit`` names within each task before the shuffle.
    """
    users = wh.table("users").select(F.lit("user").alias("kind"), "id", full_name("firstname", "lastname").alias("name"))
    courses = wh.table("courses").select(F.lit("course").alias("kind"), "id", F.col("fullname").alias("name"))
    found = (users.unionByName(courses).withColumn("_folded", fold("name"))
             .select("kind", "id", "name", F.explode(_short_texts(F.col("_folded"))).alias("text")))
    by_id = Window.partitionBy("kind", "text").orderBy("id")
    first = (found.withColumn("_rank", F.row_number().over(by_id)).where(F.col("_rank") <= limit)
             .groupBy("kind", "text").agg(F.sort_array(F.collect_list(F.struct("id", "name"))).alias("_first")))
    matches = found.groupBy("kind", "text").agg(F.count(F.lit(1)).alias("matches"))
    return matches.join(first, ["kind", "text"]).select("kind", "text", "matches", F.col("_first.id").alias("ids"),
                                                        F.col("_first.name").alias("names"))


def write_suggestions(wh: Warehouse, folder: str) -> DataFrame:
    """Write the suggestion table to a new ``folder``, sorted so that a lookup reads one stretch of one file; returns it."""
    table = suggestion_table(wh)
    table.repartitionByRange("kind", "text").sortWithinPartitions("kind", "text").write.mode("errorifexists").parquet(folder)
    return wh.spark.read.schema(table.schema).parquet(folder)


def suggest(suggestions: DataFrame, kind: str, typed: str) -> DataFrame:
    """(id, name) of the prepared suggestions for a typed text of two or three characters without wildcards."""
    if not SHORTEST <= len(typed) <= LONGEST or set(typed) & set("%_\\"):
        raise ValueError(f"no suggestions are prepared for {typed!r}")
    entry = suggestions.where((F.col("kind") == kind) & (F.col("text") == fold_text(typed)))
    return entry.select(F.inline(F.arrays_zip(F.col("ids").alias("id"), F.col("names").alias("name"))))
