"""Finds benchmark items in a corpus, edited copies included, by q-gram counting and banded alignment.

A text that holds an item with at most e edits shares at least ``len - q + 1 - q * e`` of its
q-grams with it, all on neighbouring diagonals. Each text's q-grams are looked up in those of
the benchmark, counted in overlapping bands of diagonals, and regions that reach the bound are
aligned within the band, which decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail.llm.codepoints import letters
from coursetrail.llm.textbytes import mix, small_batches

GRAM = 12
#: Edits allowed per letter of an item.
EDIT_SHARE = 0.07
#: Benchmark items compared with the corpus at once; more are taken in blocks of about this size.
BLOCK_ITEMS = 20_000
_FILTER_BITS = 20
_SLICE_BYTES = 256 << 10


def plain(text: str | None) -> str:
    """Lower case, with one space for every stretch of white space."""
    return " ".join((text or "").lower().split())


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` code points from each position on, put together from stretches of 1, 2, 4 and so on."""
    base = np.uint64(0x9E3779B97F4A7C15)
    stretch, width = codes.astype(np.uint64) + np.uint64(1), 1
    found, length = np.zeros(len(codes), dtype=np.uint64), 0
    while length < size:
        if size & width:
            fits = max(0, len(codes) - length - width + 1)
            found, length = found[:fits] * base + stretch[length : length + fits], length + width
        stretch, width = stretch[:-width] * base + stretch[width:], 2 * width
    return mix(found)


def gram_size(letters_of_item: int) -> int:
    """The longest q-grams, up to ``GRAM``, of which an item that was edited as much as allowed still keeps one."""
    return min(GRAM, letters_of_item // (int(letters_of_item * EDIT_SHARE) + 1))


@dataclass
class Items:
    """Some benchmark items and an index of their q-grams, which have ``size`` letters."""

    size: int
    ids: np.ndarray
    texts: list[str]
    grams: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    filter: np.ndarray
    edits: np.ndarray
    least: np.ndarray

    @classmethod
    def of(cls, ids: list[int], raw: list[str]) -> list[Items]:
        """One index for each size of q-grams that the items need. Items below ``GRAM`` letters are left out."""
        texts = [plain(t) for t in raw]
        groups: dict[int, list[tuple[int, str]]] = {}
        for item, text in zip(ids, texts, strict=True):
            if len(text) >= GRAM:
                groups.setdefault(gram_size(len(text)), []).append((item, text))
        return [cls._index(size, *map(list, zip(*rows))) for size, rows in sorted(groups.items())]

    @classmethod
    def _index(cls, size: int, ids: list[int], texts: list[str]) -> Items:
        part = letters(texts)
        hashes = gram_hashes(part.codes, size)
        sizes = part.ends - part.starts
        counts = sizes - size + 1
        item = np.repeat(np.arange(len(texts)), counts)
        offset = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
        grams = hashes[part.starts[item] + offset]
        order = np.argsort(grams, kind="stable")
        known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        known[grams >> np.uint64(64 - _FILTER_BITS)] = True
        edits = (sizes * EDIT_SHARE).astype(np.int64)
        return cls(size, np.array(ids, dtype=np.int64), texts, grams[order], item[order], offset[order], known, edits,
                   counts - size * edits)

    def regions(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first start, last start) of each region with enough q-grams in a band of diagonals."""
        part = letters(texts)
        if len(part.codes) < self.size:
            return
        hashes = gram_hashes(part.codes, self.size)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.grams, hashes[at], side=s) for s in ("left", "right"))
        at, low, count = at[high > low], low[high > low], (high - low)[high > low]
        entry = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        at, item, offset = np.repeat(at, count), self.item[entry], self.offset[entry]
        text = np.searchsorted(part.starts, at, side="right") - 1
        width = self.edits[item] + 1
        shift = np.array([len(t) for t in self.texts])[item]
        band = (at - part.starts[text] - offset + shift) // width
        rows = np.stack([np.tile(text, 2), np.tile(item, 2), np.concatenate([band, band - 1])])
        order = np.lexsort(rows[::-1])
        rows = rows[:, order]
        begins = np.flatnonzero(np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)]))[: rows.shape[1]]
        enough = np.diff(np.append(begins, rows.shape[1])) >= self.least[rows[1, begins]]
        for t, i, b in rows[:, begins[enough]].T.tolist():
            first = b * (int(self.edits[i]) + 1) - len(self.texts[i])
            yield t, i, first, first + 2 * int(self.edits[i]) + 1

    def find(self, texts: list[str]) -> dict[tuple[int, int], tuple[int, int]]:
        """(text, item) to (edits, start) of the best place of each item that a text holds."""
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for t, i, first, last in self.regions(texts):
            if found.get((t, i), (1, 0))[0] == 0:
                continue
            edits = int(self.edits[i])
            begin = max(0, first - edits)
            region = texts[t][begin : last + len(self.texts[i]) + edits + 1]
            exact = region.find(self.texts[i])
            n, end = (0, exact + len(self.texts[i])) if exact >= 0 else align(self.texts[i], region, last - first + 2 * edits + 1)
            if n <= edits:
                found[t, i] = min(found.get((t, i), (n, begin + end - len(self.texts[i]))), (n, max(0, begin + end - len(self.texts[i]))))
        return found


def align(item: str, region: str, band: int) -> tuple[int, int]:
    """(fewest edits, end) of ``item`` anywhere in ``region``, over diagonals 0 to ``band``."""
    a, b = letters([item]), letters([region])
    pattern, text = a.codes[a.starts[0] : a.ends[0]], b.codes[b.starts[0] : b.ends[0]]
    width = band + 1
    text = np.concatenate([text, np.zeros(max(0, len(pattern) + width - len(text)), dtype=np.uint32)])
    steps = np.arange(width)
    row = np.zeros(width, dtype=np.int64)  # edits so far, by diagonal
    for k, letter in enumerate(pattern):
        cost = row + (text[k : k + width] != letter)
        cost[:-1] = np.minimum(cost[:-1], row[1:] + 1)
        row = np.minimum.accumulate(cost - steps) + steps
    best = int(row.argmin())
    return int(row[best]), best + len(pattern)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, start): every benchmark item that a document of ``docs`` holds, at its best place.

    Case and the kind of white space don't matter; ``start`` counts letters of the text so written.
    Items shorter than ``GRAM`` letters, and null texts on either side, match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Items.of([-1 if r[0] is None else r[0] for r in rows], [r[1] for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in small_batches(batch, _SLICE_BYTES):
                    texts = [plain(t) for t in part.column(1).to_pylist()]
                    for items in shared.value:
                        hits = items.find(texts)
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(pa.array([t for t, _ in hits], pa.int64())), pa.array(items.ids[[i for _, i in hits]] if hits else [], pa.int64()),
                             pa.array([n for n, _ in hits.values()], pa.int32()), pa.array([s for _, s in hits.values()], pa.int64())],
                            ["doc_id", "item_id", "edits", "start"])

        part = texts.mapInArrow(run, "doc_id long, item_id long, edits int, start long")
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without a doc_id stay."""
    return docs.join(find_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
