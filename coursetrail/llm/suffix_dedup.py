"""Removes byte strings that the corpus holds earlier, with enhanced suffix arrays.

The suffixes that begin at recurring anchors are sorted and their common prefixes measured.
Each task sorts those that have a long string in common.
A scan over these lengths gives the common-prefix intervals of every length: each interval is
a group of suffixes with the same beginning, listed with all its members. The bytes before
the anchors are treated alike, from right to left; where they differ, a repeat cannot be
extended to the left, and the group splits. What is left together is one string with all
its occurrences, of which the earliest stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from coursetrail.llm.recurrence import Anchors, Pieces, Windows, covered, document_key, recurring_stretches
from coursetrail.llm.textbytes import Texts, mix, small_batches, stretch_hashes

#: Length in bytes from which a repeated string is removed.
REPEAT_BYTES = 100
ANCHOR_BYTES = 28
#: Into how many pieces a context is cut at most. With four, the strings of a piece have 81 of their 100 bytes in common.
PIECES = 4
#: Pieces with one core whose suffixes a single task sorts at most: a few MB.
SORTED_AT_ONCE = 20_000


def common_prefixes(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each row and the one before it in ``order``; 0 for the first."""
    out = np.zeros(len(order), dtype=np.int64)
    for k in range(1, len(order), 1 << 14):
        differ = rows[order[k : k + (1 << 14)]] != rows[order[k - 1 : k - 1 + len(order[k : k + (1 << 14)])]]
        out[k : k + len(differ)] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return out


def interval_labels(lcp: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For every row, the interval of rows that share its first ``length`` bytes."""
    labels = np.empty(len(order), dtype=np.int64)
    labels[order] = np.cumsum(lcp < length)
    return labels


def byte_rows(parts: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), dtype=np.uint8).reshape(len(parts), width)


def repeated_windows(contexts: pd.DataFrame, size: int = REPEAT_BYTES) -> list[np.ndarray]:
    """For each context, which of its windows of ``size`` bytes an earlier context holds. Earliest first."""
    before, count = contexts["before"].to_numpy(), contexts["count"].to_numpy()
    _, anchor = np.unique(contexts["hash"], return_inverse=True)
    rest = size - min(ANCHOR_BYTES, size)  # what follows the anchor, which contexts of one hash have in common
    suffixes = byte_rows([c[b:] for c, b in zip(contexts["content"], before, strict=True)], rest + 1)
    widest = int(before.max())
    prefixes = byte_rows([c[:b][::-1] for c, b in zip(contexts["content"], before, strict=True)], widest + 1)
    sort = lambda rows: np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")
    order, left_order = sort(suffixes), sort(prefixes)
    lcp, left_lcp = common_prefixes(suffixes, order), common_prefixes(prefixes, left_order)
    marked = np.zeros((len(contexts), int(count.max())), dtype=bool)
    for left in range(widest + 1):  # a window takes so many bytes before the anchor, and the rest from it on
        members = np.flatnonzero((before >= left) & (before - left < count))
        if len(members) < 2:
            continue
        after = interval_labels(lcp, order, rest - left)[members]
        ahead = interval_labels(left_lcp, left_order, left)[members]
        group = np.unique(anchor[members] * (len(contexts) + 1) + after, return_inverse=True)[1] * (len(contexts) + 1) + ahead
        later = np.ones(len(members), dtype=bool)
        later[np.unique(group, return_index=True)[1]] = False
        marked[members[later], before[members[later]] - left] = True
    return [m[:n] for m, n in zip(marked, count, strict=True)]


def context_bytes(size: int):
    """Describes a context by the bytes around its anchor, without the anchor itself."""
    def describe(texts: Texts, a: Anchors, some: np.ndarray) -> list[bytes]:
        data, anchor = texts.data.tobytes(), min(ANCHOR_BYTES, size)
        return [data[f:k] + data[k + anchor : f + n + size - 1]
                for f, n, k in zip(a.first[some].tolist(), a.count[some].tolist(), a.at[some].tolist(), strict=True)]
    return describe


def pieces_of_contexts(size: int):
    """Cuts contexts that ``context_bytes`` described by how many bytes a string has before the anchor."""
    rest = size - min(ANCHOR_BYTES, size)
    edges = np.linspace(0, rest + 1, PIECES + 1).astype(np.int64)

    def cut(contents: list[bytes], anchor: np.ndarray, before: np.ndarray, count: np.ndarray) -> Pieces:
        offsets = np.cumsum([0, *map(len, contents)])
        sums = Texts(np.frombuffer(b"".join(contents), dtype=np.uint8), offsets, 0).byte_hashes()
        found = []
        for k, (low, high) in enumerate(zip(edges[:-1], edges[1:] - 1, strict=True)):
            most, least = np.minimum(before, high), np.maximum(before - count + 1, low)
            row = np.flatnonzero(most >= least)
            at, most, least = before[row].astype(np.int64), most[row], least[row]
            core = stretch_hashes(sums, offsets[row] + at - low, offsets[row] + at + rest - high)
            found.append((row, at - most, most - least + 1, most, mix(core ^ mix(anchor[row] + np.uint64(k))), at - most, at + rest - least))
        return Pieces(*(np.concatenate(column) for column in zip(*found, strict=True)))
    return cut


def window_hashes(size: int):
    """Hashes the windows of contexts that ``context_bytes`` described, by their bytes around the anchor."""
    def tell(contents: list[bytes], count: np.ndarray) -> np.ndarray:
        offsets = np.cumsum([0, *map(len, contents)])
        sums = Texts(np.frombuffer(b"".join(contents), dtype=np.uint8), offsets, 0).byte_hashes()
        first = np.arange(count.sum()) + np.repeat(offsets[:-1] - (np.cumsum(count) - count), count)
        return stretch_hashes(sums, first, first + size - min(ANCHOR_BYTES, size))
    return tell


def remove_repeats(docs: DataFrame, size: int = REPEAT_BYTES) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``kept`` binary, ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``size`` bytes that covers it also starts earlier: in a document with a
    smaller doc_id, or further up in the same one. A null doc_id counts as the smallest, and rows that
    repeat a doc_id with the same text are one document, so neither loses bytes to the other. A null
    text counts as empty. Other columns are passed on,
    but for those that bear a new column's name.
    """
    docs = docs.drop(*("kept", "n_bytes", "n_removed", "n_spans"))
    found = recurring_stretches(docs, Windows(size, min(ANCHOR_BYTES, size), words=False),
                                context_bytes(size), lambda c: repeated_windows(c, size), window_hashes(size), keep_first=True,
                                cut=pieces_of_contexts(size), crowd=SORTED_AT_ONCE)
    keyed = docs.withColumn("_key", document_key())
    joined = keyed.join(found.select(F.col("key").alias("_key"), F.col("stretches").alias("_stretches")), "_key", "left").select(*docs.columns, "_stretches")

    text_at = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                kept, sizes, removed, spans = [], [], [], []
                for text, stretches in zip(part.column(text_at).to_pylist(), part.column(part.num_columns - 1).to_pylist(), strict=True):
                    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                    gone = covered(stretches, len(data))
                    kept.append(data[~gone].tobytes())
                    sizes.append(len(data))
                    removed.append(int(gone.sum()))
                    spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
                    [*part.schema.names[:-1], "kept", "n_bytes", "n_removed", "n_spans"])

    schema = StructType([*docs.schema.fields, StructField("kept", BinaryType()),
                         *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    return joined.mapInArrow(cut, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut from their text. A letter cut in half goes whole; ``n_chars`` follows."""
    whole = F.replace(F.expr("make_valid_utf8(cast(kept as string))"), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    cut = remove_repeats(docs).withColumn("text", text)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
