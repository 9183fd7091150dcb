"""Finds where fixed-size windows of text recur anywhere in a corpus, without shuffling all windows.

Every window is assigned to an anchor inside it: the short stretch with the smallest hash.
Equal windows have equal anchors, so only windows whose anchor recurs need a closer look. What
surrounds an anchor and holds all of its windows is its context. Most recurring contexts
recur whole; one row then stands for all their windows, and only contexts that differ
around the same anchor are compared window by window.

A short anchor, such as a common line, can stand in a great many texts that share nothing else. Contexts
can therefore be cut into pieces before they are compared. The windows of a piece have far more than the
anchor in common, its core, and a piece whose core nobody else has is dropped. What still is
too much for one task is spread over all tasks by the hashes of its windows.

Steps: count anchors (one row per anchor and task), broadcast a bitmap of fixed size of those
that recur, list the contexts of these, cut and compare the differing ones, and join the
stretches found back to the documents. A full bitmap lets more anchors through but loses none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail.llm.scratch import written
from coursetrail.llm.textbytes import Texts, owners, running, slices, small_batches, stretch_hashes, within

#: Bits of the bitmap of recurring anchors: 4 MB, whatever the corpus.
BITMAP_BITS = 1 << 25
#: Contexts compared in one task, about.
CONTEXTS_PER_GROUP = 20_000
#: Differing contexts of one anchor that a single task compares at most, if they are not cut into pieces.
CROWD = 1_000
_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class Windows:
    """What recurs: windows of ``size`` items (words or bytes) with anchors of ``anchor`` items."""

    size: int
    anchor: int
    words: bool


@dataclass
class Anchors:
    """The anchors of some texts: each one's hash, and the windows it has."""

    at: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    count: np.ndarray
    text: np.ndarray
    sums: np.ndarray
    offsets: np.ndarray


def anchors(texts: Texts, windows: Windows) -> Anchors | None:
    """The anchors of all windows that lie within one text, in order; None if there are none."""
    if windows.words:
        words = texts.words()
        sums, offsets = running(words.hashes), words.offsets
    else:
        sums, offsets = texts.byte_hashes(), texts.offsets
    first = within(offsets, windows.size)
    if not len(first):
        return None
    place = np.arange(len(sums) - windows.anchor)
    hashes = stretch_hashes(sums, place, place + windows.anchor)
    owner = owners(hashes, first, windows.size - windows.anchor + 1)
    text = np.searchsorted(offsets, first, side="right") - 1
    begins = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (text[1:] != text[:-1])]))
    return Anchors(owner[begins], hashes[owner[begins]], first[begins], np.diff(np.append(begins, len(first))),
                   text[begins], sums, offsets)


def document_key() -> Column:
    """Tells documents apart even where a doc_id repeats; rows equal in id and text are one document seen twice."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))


def recurring_bitmap(docs: DataFrame, windows: Windows) -> tuple[np.ndarray, int]:
    """(bitmap over hashes of anchors seen more than once, their number)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [a.hashes for t in slices(batch.column(0)) if (a := anchors(t, windows)) is not None]
            if found:
                values, times = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(np.minimum(times, 2))], ["hash", "n"])

    recurring = docs.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
    return bitmap(recurring)


def bitmap(hashes: DataFrame) -> tuple[np.ndarray, int]:
    """``hashes`` (hash) as a bitmap with two bits for each. The driver gets one number per 64 bits at most."""
    both = hashes.select(F.explode(F.array("hash", F.shiftrightunsigned("hash", 32))).alias("hash"))
    word = F.shiftrightunsigned("hash", 6).bitwiseAND(F.lit(BITMAP_BITS // 64 - 1)).cast("int")
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    rows = both.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n")).toArrow()
    bits = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bits, int(rows["n"].to_numpy().sum()) // 2


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have both of their bits set: all that were put in, and few others until it fills up."""
    words = bits.view(np.uint64)
    found = [(words[(h >> np.uint64(6)) & np.uint64(len(bits) - 1)] >> (h & np.uint64(63))) & np.uint64(1)
             for h in (hashes, hashes >> np.uint64(32))]
    return (found[0] & found[1]).astype(bool)


#: A context to compare: its anchor, in how many places it stands, its windows, the items before the anchor, its content, and its earliest place.
CONTEXT_COLUMNS = ["hash", "times", "count", "before", "content", "doc_id", "first", "key"]

#: Takes the texts, their anchors and the chosen ones among them, and describes each context in bytes.
Describe = Callable[[Texts, Anchors, np.ndarray], list[bytes]]
#: Takes the contexts of some anchors, earliest first, and says of each window whether it counts.
Compare = Callable[[pd.DataFrame], list[np.ndarray]]
#: Takes the contents of some contexts and how many windows each has, and hashes every window but for its anchor's place.
Tell = Callable[[list[bytes], np.ndarray], np.ndarray]


@dataclass
class Pieces:
    """Pieces of some contexts: the context each comes from, its first window there, its windows, and its bytes."""

    row: np.ndarray
    skipped: np.ndarray
    count: np.ndarray
    before: np.ndarray
    core: np.ndarray
    start: np.ndarray
    end: np.ndarray


#: Takes the contents of some contexts, their anchors' hashes and places, and how many windows each has, and cuts them.
Cut = Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray], Pieces]


def pieces_in_common(contexts: DataFrame, cut: Cut) -> DataFrame:
    """The pieces of ``contexts`` whose core several of them have, as contexts with the core's hash for the anchor's.

    Cores are counted first, as anchors are, so that only pieces with a partner are written out.
    """
    fields = ["content", "hash", "before", "count"]

    def pieces(batch: pa.RecordBatch) -> Pieces:
        content, anchor, before, count = (batch.column(f) for f in fields)
        return cut(content.to_pylist(), anchor.to_numpy().view(np.uint64), before.to_numpy(), count.to_numpy())

    def count_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, times = np.unique(pieces(batch).core, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(times)], ["hash", "n"])

    cores = contexts.select(*fields).mapInArrow(count_cores, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
    shared = contexts.sparkSession.sparkContext.broadcast(bitmap(cores)[0])

    def list_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = pieces(batch)
            some = np.flatnonzero(in_bitmap(shared.value, p.core))
            row = pa.array(p.row[some])
            contents = batch.column("content").to_pylist()
            content = [contents[r][a:z] for r, a, z in zip(p.row[some].tolist(), p.start[some].tolist(), p.end[some].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(p.core[some].view(np.int64)), batch.column("times").take(row), pa.array(p.count[some].astype(np.int32)),
                 pa.array(p.before[some].astype(np.int32)), pa.array(content, pa.binary()), batch.column("doc_id").take(row),
                 pa.array((batch.column("first").to_numpy()[p.row[some]] + p.skipped[some]).astype(np.int32)), batch.column("key").take(row)],
                CONTEXT_COLUMNS)

    return contexts.mapInArrow(list_pieces, contexts.schema)


def crowd_windows(contexts: DataFrame, windows: Windows, tell: Tell, keep_first: bool) -> DataFrame:
    """(key, start, end) of the windows that several of the ``contexts`` hold, compared by hash: no task needs all contexts of an anchor."""

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, _SLICE_BYTES):
                count = part.column("count").to_numpy()
                row = np.repeat(np.arange(len(count)), count)
                step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                hashes = tell(part.column("content").to_pylist(), count) ^ (part.column("before").to_numpy()[row] - step).astype(np.uint64)
                owner = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column("hash").take(owner), pa.array(hashes.view(np.int64)), part.column("doc_id").take(owner),
                     pa.array((part.column("first").to_numpy()[row] + step).astype(np.int32)), part.column("key").take(owner)],
                    ["hash", "window", "doc_id", "start", "key"])

    places = (contexts.drop("times")
              .mapInArrow(list_windows, "hash long, window long, doc_id long, start int, key long"))
    place = F.struct("doc_id", "start", "key")
    recurring = written(places.groupBy("hash", "window").agg(F.count("*").alias("n"), F.min(place).alias("earliest"))
                        .where("n > 1").drop("n"), "windows")
    found = places.join(recurring, ["hash", "window"])
    if keep_first:
        found = found.where(~place.eqNullSafe(F.col("earliest")))
    return found.select("key", "start", (F.col("start") + windows.size).alias("end"))


def differing_contents(places: DataFrame, several: DataFrame) -> DataFrame:
    """(hash, context, content) of the contexts around the anchors in ``several`` (hash), and of few others.

    Most contents belong to contexts that recur whole, which nobody compares. A bitmap tells them before anything is shuffled.
    """
    shared = places.sparkSession.sparkContext.broadcast(bitmap(several.select("hash"))[0])

    @F.pandas_udf("boolean")
    def may_differ(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_bitmap(shared.value, hashes.to_numpy().view(np.uint64)))

    return (places.where("content is not null").select("hash", "context", "content").where(may_differ("hash"))
            .groupBy("hash", "context").agg(F.max("content").alias("content")))


def recurring_stretches(docs: DataFrame, windows: Windows, describe: Describe, compare: Compare, tell: Tell, keep_first: bool,
                        cut: Cut | None = None, crowd: int | None = None) -> DataFrame:
    """(key, stretches array<struct<start, end>>): items covered by recurring windows, by document.

    With ``keep_first``, the earliest place of a window (by doc_id, then by position) doesn't count.
    With ``cut``, differing contexts are compared in pieces. ``crowd`` bounds what one task compares for one anchor or core.
    """
    crowd = crowd or CROWD
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bits = recurring_bitmap(docs, windows)[0]
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def list_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told: set[tuple[int, int]] = set()
            for texts in slices(batch.column(1)):
                a = anchors(texts, windows)
                if a is None:
                    continue
                some = np.flatnonzero(in_bitmap(shared.value, a.hashes))
                if not len(some):
                    continue
                first, count = a.first[some], a.count[some]
                context = stretch_hashes(a.sums, first, first + count + windows.size - 1) ^ (a.at[some] - first).astype(np.uint64)
                # One row per context and batch carries its content.
                pairs = list(zip(a.hashes[some].tolist(), context.tolist(), strict=True))
                new = np.array([k for k, p in enumerate(pairs) if p not in told and not told.add(p)], dtype=np.int64)
                content = np.full(len(some), None, dtype=object)
                content[new] = describe(texts, a, some[new])
                row = texts.first_row + a.text[some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.hashes[some].view(np.int64)), pa.array(context.view(np.int64)), batch.column(0).take(pa.array(row)),
                     batch.column(2).take(pa.array(row)), pa.array((first - a.offsets[a.text[some]]).astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array((a.at[some] - first).astype(np.int32)), pa.array(content, pa.binary())],
                    ["hash", "context", "doc_id", "key", "first", "count", "before", "content"])

    places = written(docs.select("doc_id", "text", document_key().alias("key")).mapInArrow(
        list_contexts, "hash long, context long, doc_id long, key long, first int, count int, before int, content binary"), "places")
    contexts = written(places.groupBy("hash", "context").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "first", "key")).alias("lead"),
        F.max("count").alias("count"), F.max("before").alias("before")), "contexts")
    several = written(contexts.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "several")
    compared = written(contexts.join(differing_contents(places, several), ["hash", "context"])
                       .select("hash", "times", "count", "before", "content", "lead.*").select(*CONTEXT_COLUMNS), "compared")
    if cut is not None:
        compared = written(pieces_in_common(compared, cut), "pieces")
        several = written(compared.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "several")

    def compare_group(table: pa.Table) -> pa.Table:
        rows = table.to_pandas().sort_values(["doc_id", "first"], na_position="first", kind="stable").reset_index(drop=True)
        keys, starts, ends = [], [], []
        for key, first, marked in zip(rows["key"], rows["first"], compare(rows), strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
            keys += [key] * (len(edges) // 2)
            starts += (first + edges[::2]).tolist()
            ends += (first + edges[1::2] + windows.size - 1).tolist()
        return pa.table({"key": pa.array(keys, pa.int64()), "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())})

    few, most = several.agg(F.sum(F.when(F.col("n") <= crowd, F.col("n"))), F.max("n")).first()
    groups = max(1, -(-(few or 0) // CONTEXTS_PER_GROUP))
    differing = (compared.join(several.where(F.col("n") <= crowd).select("hash"), "hash", "left_semi")
                 .withColumn("group", F.pmod("hash", F.lit(groups)))
                 .groupBy("group").applyInArrow(compare_group, "key long, start int, end int"))
    if (most or 0) > crowd:
        crowded = compared.join(several.where(F.col("n") > crowd).select("hash"), "hash", "left_semi")
        differing = differing.unionByName(crowd_windows(crowded, windows, tell, keep_first))
    again = places.drop("content", "before").join(contexts.where("times > 1").select("hash", "context", "lead"), ["hash", "context"])
    if keep_first:
        again = again.where(~(F.struct("doc_id", "first").eqNullSafe(F.struct("lead.doc_id", "lead.first"))))
    whole = again.select("key", F.col("first").alias("start"), (F.col("first") + F.col("count") + windows.size - 1).alias("end"))
    return differing.unionByName(whole).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))


def covered(stretches: list[dict] | None, size: int) -> np.ndarray:
    """Which of ``size`` items the stretches cover."""
    steps = np.zeros(size + 1, dtype=np.int32)
    if stretches is not None and len(stretches):
        np.add.at(steps, [s["start"] for s in stretches], 1)
        np.add.at(steps, [s["end"] for s in stretches], -1)
    return np.cumsum(steps[:-1]) > 0
