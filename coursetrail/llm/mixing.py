"""Mix the sources of a corpus to target weights, repeating small sources and thinning out large ones.

A source's documents, laid end to end, are cut into blocks of ``BLOCK_WORDS`` words. Its target says how many
blocks the mix draws from it: whole passes over all of them first, then a random part of one more pass. A splitting
tree deals the draws out: it halves the output shards again and again, and at each fork draws from a multivariate
hypergeometric distribution how many blocks of each source go left, as if all blocks lay shuffled in one row. So every
shard holds the same number of blocks, every source ends up with exactly its quota, and nothing is shuffled globally: a
keyed permutation tells each block which draws are its own. Blocks are then shuffled within their shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail.llm.numbering import running_total
from coursetrail.llm.scratch import written

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
BLOCK_WORDS = 256
#: A shard holds about this many words, and there are at least so many shards.
SHARD_WORDS, LEAST_SHARDS = 1 << 26, 64
#: numpy draws from fewer than 1e9 blocks, so blocks grow with corpora beyond 1e11 words.
MOST_BLOCKS = 1 << 29
#: How often a source may be repeated at most.
MOST_PASSES = 3


def word_count(text: Column) -> Column:
    """How many words a text has; none if it is null."""
    return F.coalesce(F.length(F.translate(F.regexp_replace(text, WORD, "w"), BLANKS, "")), F.lit(0)).cast("long")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_PASSES) -> list[float]:
    """All words shared among the sources by weight, at most ``most`` times a source's own size.

    What a source can't take is shared among the others by their weights, until none is above its limit.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else unit * weights[s]
            left -= targets[s]
        open_ -= full or open_
    return targets


def _scrambled(x: np.ndarray, key: int) -> np.ndarray:
    """Random-looking 64-bit numbers, the same for the same ``x`` and ``key``."""
    x = x.astype(np.uint64) + np.uint64((key * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a random permutation of 0 to n - 1, chosen by ``key``, puts each ``index``.

    A Feistel network permutes the next power of four; a number beyond n goes through it again until it is below.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for turn in range(4):
            left, right = right, left ^ (_scrambled(right, key * 4 + turn) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many of each source's ``quotas`` each shard gets: an array of shards by sources."""
    total, dealt = int(quotas.sum()), np.zeros((shards, len(quotas)), np.int64)
    forks = [(0, shards, quotas)]
    while forks:
        first, end, here = forks.pop()
        if end - first == 1:
            dealt[first] = here
            continue
        middle = (first + end) // 2
        room = total * middle // shards - total * first // shards
        left = np.random.default_rng([seed, first, end]).multivariate_hypergeometric(here, room, method="marginals")
        forks += [(first, middle, left), (middle, end, here - left)]
    return dealt


@dataclass
class Draws:
    """Which blocks of each source the mix takes, and where they go. All arrays have one entry for each source."""

    block: int
    seed: int
    sizes: np.ndarray
    passes: np.ndarray
    rest: np.ndarray
    ends: np.ndarray  #: shards by sources: the draws of the source up to and with this shard

    @classmethod
    def plan(cls, sizes: Sequence[int], targets: Sequence[float], block: int, seed: int) -> Draws:
        size, wanted = np.array(sizes, np.int64), np.floor(np.array(targets) + 0.5).astype(np.int64)
        block = max(block, int(size.sum()) // MOST_BLOCKS + 1)
        passes, rest = np.divmod(np.minimum(wanted, MOST_PASSES * size), np.maximum(size, 1))
        quotas = passes * -(-size // block) + -(-rest // block)
        shards = max(LEAST_SHARDS, -(-int(wanted.sum()) // SHARD_WORDS))
        return cls(block, seed, size, passes, rest, split_quotas(quotas, shards, seed).cumsum(axis=0))

    def spans(self, source: int, start: np.ndarray, size: np.ndarray) -> pd.DataFrame:
        """What the mix takes of documents of one source, each given by its first word's place there and its size."""
        b, total = self.block, int(self.sizes[source])
        whole, blocks = total // b, -(-total // b)
        pieces = np.where(size > 0, (start + size - 1) // b - start // b + 1, 0)
        doc = np.repeat(np.arange(len(start)), pieces)
        block = start[doc] // b + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        low, high = np.maximum(start[doc], block * b), np.minimum(start[doc] + size[doc], (block + 1) * b)
        found = []
        for turn in range(int(self.passes[source]) + 1):
            # The source's last block may be short. It comes last, so that all blocks before it are whole.
            rank = block.copy()
            rank[block < whole] = permuted(block[block < whole], whole, self.seed + 7919 * source + turn)
            end = high
            if turn == self.passes[source]:
                end = np.minimum(high, block * b + np.clip(int(self.rest[source]) - rank * b, 0, b))
            some = end > low
            draw = turn * blocks + rank[some]
            found.append(pd.DataFrame({
                "doc": doc[some], "shard": np.searchsorted(self.ends[:, source], draw, side="right"),
                "place": _scrambled(draw, self.seed + source).astype(np.int64),
                "first_word": (low - start[doc])[some], "n_words": (end - low)[some]}))
        return pd.concat(found, ignore_index=True)


@dataclass
class Mix:
    """``documents``: (doc_id, source, size, source_size, target, start), one row for each document, ``start`` being the
    words before it. ``spans``: (shard, place, start, first_word, n_words), what the shards hold, in order of ``place``."""

    documents: DataFrame
    spans: DataFrame


def mix(docs: DataFrame, weight: Callable[[int], float], block_words: int = BLOCK_WORDS, seed: int = 17) -> Mix:
    """Plan a mix as large as the corpus, in which sources count by weight.

    ``docs`` have ``doc_id``, ``source`` and ``text``. Sources are ordered by code point, null last, and ``weight`` gives
    the weight of each by its number, from 0. A source's words in the mix are its target, rounded. A null or blank text
    has no words and no spans. Repeated rows count as documents of their own. An empty corpus gives an empty mix.
    The same documents always give the same mix. One row for each source comes to the driver.
    """
    # Written first: dealing out rows by range reads them twice.
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sized = running_total(sizes, "size", "source", "doc_id", "size")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.min("start").alias("first")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = target_sizes([r.size for r in found], [weight(i) for i in range(len(found))])
    draws = Draws.plan([r.size for r in found], targets, block_words, seed)
    sources = docs.sparkSession.createDataFrame(
        [(r.source, i, r.size, t, r.first) for i, (r, t) in enumerate(zip(found, targets))],
        "name string, number int, source_size long, target double, first long")
    documents = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for number, rows in part.groupby("number"):
                spans = draws.spans(number, (rows["start"] - rows["first"]).to_numpy(), rows["size"].to_numpy())
                spans["start"] = rows["start"].to_numpy()[spans.pop("doc")]
                yield spans

    spans = documents.where("size > 0").select("number", "start", "first", "size").mapInPandas(
        cut, "shard int, place long, start long, first_word long, n_words long")
    return Mix(documents.drop("number", "first"), spans)


def mixed_texts(docs: DataFrame, mixed: Mix) -> DataFrame:
    """The mix itself: (shard, place, doc_id, text), each shard in one task and in its shuffled order.

    ``docs`` are those the mix was made of, with unique ids. A text is a stretch of a document, its words joined by blanks.
    """
    spans = (mixed.documents.where("size > 0").select("doc_id", "start").join(mixed.spans, "start")
             .groupBy("doc_id").agg(F.collect_list(F.struct("shard", "place", "first_word", "n_words")).alias("spans")))
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"))
    texts = docs.select("doc_id", words.alias("words")).join(spans, "doc_id").select("doc_id", F.explode(F.transform("spans", lambda s: F.struct(
        s["shard"].alias("shard"), s["place"].alias("place"), s["first_word"].alias("first_word"),
        F.array_join(F.slice("words", (s["first_word"] + 1).cast("int"), s["n_words"].cast("int")), " ").alias("text")))).alias("s"))
    return (texts.select("s.shard", "s.place", "doc_id", "s.first_word", "s.text").repartition("shard")
            .sortWithinPartitions("shard", "place", "doc_id", "first_word").drop("first_word"))
