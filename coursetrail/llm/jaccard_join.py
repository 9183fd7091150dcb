"""Joins documents whose sets of word n-grams are alike, by a T-occurrence search.

Two sets with a Jaccard similarity of ``T`` or more share most of their smallest hashes, so each
set is first represented by its ``SKETCH`` smallest ones, and the inverted lists of these are
searched for documents that share enough of them. Lists are ordered by length. As in
DivideSkip, a document that must share t of its h lists with a partner skips its t - 1 longest: the
partner shows up in one of the others. Only these short lists are merged; candidates are
then probed in the whole sets by binary search, which decides exactly.

Copies of a set are joined as one. Groups of thousands of near copies are joined through one
member first; pairs are listed only where a list still spans several groups. If such a list is
long, its holders are told apart by the hashes that few of them have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail.llm.components import connected_components
from coursetrail.llm.recurrence import bitmap, in_bitmap
from coursetrail.llm.scratch import written
from coursetrail.llm.textbytes import Texts, mix, running, slices, stretch_hashes

#: Hashes of a set that stand for it in the search. Smaller sets are represented whole.
SKETCH = 96
#: Share of a sketch that two sets with a similarity of 0.75 have in common but for a chance of about
#: one in 10**8 per pair at exactly 0.75, and far less above it.
COMMON = 0.48
#: Holders up to which all pairs of a list are looked at. Longer lists are searched another way, with the same result.
LONG_LIST = 64


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the distinct word n-grams of each text in ascending order of hash.

    A text with fewer words is one n-gram of all of them; without words its set is empty.
    """
    found = texts.words(fold_case=True)
    first, hashes = found.windows(words)
    text = np.searchsorted(found.offsets, first, side="right") - 1
    counts = np.diff(found.offsets)
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        # All words of a short text, marked by their number.
        whole = mix(stretch_hashes(running(found.hashes), found.offsets[short], found.offsets[short + 1]) + counts[short].astype(np.uint64))
        hashes, text = np.concatenate([hashes, whole]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(texts) + 1))


def least_common(size: int, percent: int) -> int:
    """Hashes of its sketch that a set must share with a partner.

    A set so small that all its partners' sketches are whole too shares ``percent`` of its hashes for certain.
    """
    if 100 * size <= percent * SKETCH:
        return -(-percent * size // 100)
    return max(1, int(min(size, SKETCH) * COMMON))


def least_common_of(size: Column, percent: int) -> Column:
    """``least_common`` for a column, looked up in a list with one entry per size of a sketch."""
    known = F.array(*[F.lit(least_common(n, percent)) for n in range(SKETCH + 1)])
    return F.get(known, F.least(size, F.lit(SKETCH)).cast("int"))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, size, sum_a, sum_b, sketch array<long>): the two sums are equal for equal sets only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                hashes, offsets = shingle_sets(texts, words)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(k)))]) for k in (1, 2)]
                sizes = np.diff(offsets)
                kept = np.minimum(sizes, SKETCH)
                ends = np.cumsum(kept)
                place = np.arange(ends[-1]) + np.repeat(offsets[:-1] - (ends - kept), kept)
                sketch = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(hashes[place].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array(sizes),
                     *(pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums), sketch],
                    ["doc_id", "size", "sum_a", "sum_b", "sketch"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, size long, sum_a long, sum_b long, sketch array<long>"))


def whole_sets(docs: DataFrame, words: int, percent: int, recurring: np.ndarray) -> DataFrame:
    """(id, hits, hashes binary): sets whose sketch shares enough recurring hashes to have a partner at all."""
    shared = docs.sparkSession.sparkContext.broadcast(recurring)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                hashes, offsets = shingle_sets(texts, words)
                ids, sets = [], []
                for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                    sketch = hashes[a : min(b, a + SKETCH)]
                    if len(sketch) and in_bitmap(shared.value, sketch).sum() >= least_common(b - a, percent):
                        ids.append(texts.first_row + k)
                        sets.append(hashes[a:b].tobytes())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids, pa.int64())), pa.array(sets, pa.binary())], ["id", "hashes"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "id long, hashes binary")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose sets reach the similarity: each hash of the smaller set is probed in the larger."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                small, large = sorted((np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y)), key=len)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                common = int((large[at] == small).sum())
                keep.append(100 * common >= percent * (len(small) + len(large) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("id").alias("a"), F.col("hashes").alias("x"))
    other = sets.select(F.col("id").alias("b"), F.col("hashes").alias("y"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def join_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``, whatever other columns it has.

    Two documents are linked when 100 * shared n-grams >= ``percent`` * n-grams of either. The component is the
    smallest doc_id that links lead to. A text without words, or null, is linked with nothing. A row
    without a doc_id has no component, and rows that repeat a doc_id count as one node.
    """
    rows = written(sketches(docs, words), "sketches")
    classes = written(rows.where("size > 0 and doc_id is not null").groupBy("size", "sum_a", "sum_b")
                      .agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), "classes")
    hits = classes.select("id", "size", F.explode("sketch").alias("hash"))
    lists = written(hits.groupBy("hash").agg(F.count("*").alias("length")).where("length > 1"), "lists")
    bits, _ = bitmap(lists)
    sets = written(whole_sets(docs, words, percent, bits).join(classes.select("id"), "id", "left_semi").dropDuplicates(["id"]), "sets")

    # The lists of each set, shortest first, without the longest ones that a partner can't hide in.
    searched = (hits.join(sets.select("id"), "id", "left_semi").join(lists, "hash").groupBy("id")
                .agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("length", "hash"))).alias("lists"))
                .withColumn("merged", F.size("lists") - least_common_of(F.col("size"), percent) + 1).where("merged > 0"))
    postings = written(searched.select("id", "size", F.explode(F.slice("lists", F.lit(1), F.col("merged"))).alias("list"))
                       .select("id", "size", "list.hash"), "postings")

    links = None
    groups = postings.select("id", F.col("id").alias("component")).distinct()
    for pivot in (F.min, F.max):
        placed = postings.join(groups, "id")
        heads = placed.groupBy("hash").agg(pivot(F.struct("component", "id")).alias("head"), F.count("*").alias("n")).where("n > 1")
        near = (placed.join(heads, "hash").where("component <> head.component")
                .groupBy("id", F.col("head.id").alias("head")).agg(F.count("*").alias("n")))
        best = near.groupBy("id").agg(F.max_by("head", F.struct("n", "head")).alias("head"))
        found = similar(best.select(F.col("id").alias("a"), F.col("head").alias("b")), sets, percent)
        links = written(found if links is None else links.unionByName(found), "similar")
        groups = with_components(postings, links)
    placed = written(postings.join(groups, "id"), "placed")
    open_lists = placed.groupBy("hash").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low < high")
    short = across(placed.join(open_lists.where(F.col("n") <= LONG_LIST).select("hash"), "hash", "left_semi"), percent).select("a", "b")
    links = written(links.unionByName(similar(short, sets, percent)), "similar")
    crowded = placed.join(open_lists.where(F.col("n") > LONG_LIST).select("hash"), "hash", "left_semi")
    links = written(links.unionByName(links_in_crowds(crowded, links, sets, percent)), "similar")
    members = classes.join(connected_components(links), "id", "left").select("size", "sum_a", "sum_b", F.coalesce("component", "id").alias("component"))
    return (rows.drop("sketch").join(members, ["size", "sum_a", "sum_b"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def across(postings: DataFrame, percent: int) -> DataFrame:
    """(a, b, common, ...): pairs of different components that share a list of ``postings`` and are alike in size.

    ``common`` counts the lists they share. ``usual_a`` and ``usual_b`` follow if ``postings`` has a column ``usual``.
    """
    more = [c for c in ("size", "usual") if c in postings.columns]
    left = postings.select("hash", F.col("id").alias("a"), F.col("component").alias("of_a"), *(F.col(c).alias(f"{c}_a") for c in more))
    right = postings.select("hash", F.col("id").alias("b"), F.col("component").alias("of_b"), *(F.col(c).alias(f"{c}_b") for c in more))
    alike = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return (left.join(right, "hash").where((F.col("of_a") < F.col("of_b")) & alike)
            .groupBy("a", "b", *(f"{c}_{side}" for c in more for side in "ab")).agg(F.count("*").alias("common")))


def links_in_crowds(crowded: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets that meet in long lists, where pairing all holders would grow with their square.

    Here whole sets are looked at. A hash that more than ``LONG_LIST`` of them hold is usual. Two sets whose
    overlap exceeds the usual hashes of either must share an unusual one, whose list is short. The others
    are usual nearly throughout, and so alike: they are joined through the most usual set of a list
    first, and only those still apart are paired.
    """
    ids = written(crowded.select("id", "size").distinct(), "crowd")
    hashes = F.expr("transform(sequence(0, size - 1), k -> substring(hashes, cast(8 * k + 1 as int), 8))")
    whole = written(sets.join(ids, "id").select("id", "size", F.explode(hashes).alias("hash")), "whole")
    held = written(whole.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "held")
    usual = whole.join(held.where(F.col("n") > LONG_LIST), "hash", "left_semi").groupBy("id").agg(F.count("*").alias("usual"))
    ranked = written(ids.join(usual, "id", "left").select("id", "size", F.coalesce("usual", F.lit(0)).alias("usual")), "ranked")

    # A partner of the same size needs so many hashes in common, a smaller one no fewer than ``percent`` of the set.
    core = crowded.select("hash", "id").join(ranked.where(100 * F.col("usual") >= percent * F.col("size")), "id")
    heads = core.groupBy("hash").agg(F.max_by("id", F.struct(2 * F.col("usual") - F.col("size"), "id")).alias("head"))
    stars = core.join(heads, "hash").where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b")).distinct()
    found = written(similar(stars, sets, percent), "similar")
    groups = written(with_components(ranked, links.unionByName(found)).join(ranked, "id"), "ranked")

    needed = percent * (F.col("size_a") + F.col("size_b"))
    most_usual = (100 + percent) * F.least("usual_a", "usual_b")
    unusual = whole.drop("size").join(held.where(F.col("n") <= LONG_LIST).select("hash"), "hash").join(groups, "id")
    apart = across(unusual, percent).where((100 + percent) * F.col("common") + most_usual >= needed)
    placed = core.select("hash", "id").join(groups, "id")
    still = placed.groupBy("hash").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("hash")
    alike = across(placed.join(still, "hash", "left_semi"), percent).where(most_usual >= needed)
    pairs = apart.select("a", "b").unionByName(alike.select("a", "b")).distinct()
    return found.unionByName(similar(pairs, sets, percent))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, from each group of near duplicates.

    Rows without a doc_id or without words stay; of rows equal in doc_id and text one stays.
    """
    extra = join_near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def with_components(postings: DataFrame, links: DataFrame) -> DataFrame:
    ids = postings.select("id").distinct()
    return ids.join(connected_components(links), "id", "left").select("id", F.coalesce("component", "id").alias("component"))
