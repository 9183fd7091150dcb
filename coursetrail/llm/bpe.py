"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Merges are found with a segment tree over the ranks of adjacent pairs: its root names the
lowest-ranked pair, the leftmost of equals; merging it changes at most three leaves, and
each change climbs the tree in logarithmic time. The trees of all new words of a batch
stand side by side in numpy arrays and advance together, one merge per step.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail.llm.textbytes import small_batches

#: Words whose encoding a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
#: Letters of the words merged together; a longer word is merged alone.
MERGED_LETTERS = 1 << 15
_NONE = np.int64(1 << 62)


class Vocabulary:
    """Token ids, merges and split pattern of a word-level BPE file with end-of-word tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids: dict[str, int] = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        by_id = {i: t for t, i in [*ids.items(), *special.items()]}
        self.token_column = pa.array([by_id.get(i, "") for i in range(max(by_id) + 1)])
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        ending = spec["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.last = np.array([ids[c + ending] for c in letters])
        pairs = np.array([(ids[a] << 32 | ids[b], rank, ids[a + b])
                          for rank, (a, b) in enumerate(spec["model"]["merges"])], dtype=np.int64)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.pair_keys, self.pair_ranks, self.pair_ids = (np.ascontiguousarray(c) for c in pairs.T)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, merged id) of each pair; the rank of a pair that never merges is ``_NONE``."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_ranks[at], _NONE), self.pair_ids[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as int32 bytes. Words of like length share one set of trees."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        out = [b""] * len(raw)
        by_width: dict[int, list[int]] = {}
        for i, b in enumerate(raw):
            by_width.setdefault(max(2, 1 << (len(b) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            step = max(1, MERGED_LETTERS // width)
            for k in range(0, len(members), step):
                part = members[k : k + step]
                for i, ids in zip(part, self._merge([raw[i] for i in part], width), strict=True):
                    out[i] = ids
        return out

    def _merge(self, words: list[bytes], width: int) -> Iterator[bytes]:
        n = len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=n)
        letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(n, width)
        place = np.arange(width)
        ids = np.where(place < lengths[:, None] - 1, self.inner[letters], self.last[letters])
        ids[place >= lengths[:, None]] = -1
        after = np.where(place + 1 < lengths[:, None], place + 1, width)
        before = np.broadcast_to(place - 1, (n, width)).copy()

        # A leaf holds rank * width + place, so that the smallest leaf is the leftmost of the lowest rank.
        tree = np.full((n, 2 * width), _NONE)
        ranks, _ = self.look_up(ids[:, :-1], ids[:, 1:])
        tree[:, width:-1] = np.where(ranks < _NONE, ranks * width + place[:-1], _NONE)
        node = width
        while node > 1:
            tree[:, node // 2 : node] = np.minimum(tree[:, node : 2 * node : 2], tree[:, node + 1 : 2 * node : 2])
            node //= 2

        def set_leaf(rows: np.ndarray, leaf: np.ndarray, value: np.ndarray | np.int64) -> None:
            at = leaf + width
            tree[rows, at] = value
            while at.size and at[0] > 1:
                at = at >> 1
                tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])

        def refresh(rows: np.ndarray, leaf: np.ndarray) -> None:
            """Puts the rank of the pair that now begins at ``leaf`` into the tree."""
            nxt = after[rows, leaf]
            right = np.where(nxt < width, ids[rows, np.minimum(nxt, width - 1)], -1)
            rank, _ = self.look_up(ids[rows, leaf], right)
            set_leaf(rows, leaf, np.where(rank < _NONE, rank * width + leaf, _NONE))

        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while rows.size:
            left = tree[rows, 1] % width
            right = after[rows, left]
            _, merged = self.look_up(ids[rows, left], ids[rows, right])
            ids[rows, left] = merged
            ids[rows, right] = -1
            beyond = after[rows, right]
            after[rows, left] = beyond
            inside = beyond < width
            before[rows[inside], beyond[inside]] = left[inside]
            set_leaf(rows, right, _NONE)
            refresh(rows, left)
            previous = before[rows, left]
            has = previous >= 0
            refresh(rows[has], previous[has])
            rows = rows[tree[rows, 1] < _NONE]
        kept = ids >= 0
        flat, ends = ids[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        start = 0
        for end in ends:
            yield flat[start:end]
            start = end


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take letters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class Encoder:
    """Encodes texts and remembers the words it has met, each as the bytes of its int32 ids."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.forget()

    def forget(self) -> None:
        self.chunks: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """Stretches between blanks; a special token stands alone, marked by a blank before it."""
        pattern = self.vocab.special_pattern
        if pattern is None or "<|" not in text:
            return text.replace("\n", " ").split(" ")
        out: list[str] = []
        for k, part in enumerate(pattern.split(text)):
            out += [" " + part] if k % 2 else part.replace("\n", " ").split(" ")
        return out

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        if len(self.chunks) > REMEMBERED_WORDS:
            self.forget()
        split = [self.split(t or "") for t in texts]
        self.learn({c for cs in split for c in cs}.difference(self.chunks))
        known = self.chunks
        for chunks in split:
            yield np.frombuffer(b"".join([known[c] for c in chunks]), dtype=np.int32)

    def learn(self, chunks: set[str]) -> None:
        vocab, words = self.vocab, self.words
        pieces: dict[str, list[str]] = {}
        for c in chunks:
            if c[0] == " ":
                self.chunks[c] = np.int32(vocab.special[c[1:]]).tobytes()
            else:  # letters are folded one by one: a final capital sigma has no form of its own
                pieces[c] = vocab.words.findall(unicodedata.normalize("NFC", c).replace("Σ", "σ").lower())
        new = list({w for ws in pieces.values() for w in ws if w not in words})
        words.update(zip(new, vocab.encode_words(new), strict=True))
        for c, ws in pieces.items():
            self.chunks[c] = b"".join([words[w] for w in ws])


def decode(vocab: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """The tokens as the vocabulary writes them, joined by spaces: the file names no decoder of its own."""
    tokens = pa.ListArray.from_arrays(ids.offsets, vocab.token_column.take(ids.values))
    return pc.binary_join(tokens, " ")


def encode_and_decode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, ids array<int>, decoded string) for every row of ``docs``, whatever other columns it has.

    A null text counts as empty and gives no ids. Repeated rows each give a row, and a null
    doc_id is passed on. Texts are encoded whole, however long. The vocabulary file is sent to the executors.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary_path)
    name = vocabulary_path.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(SparkFiles.get(name))
        encoder = Encoder(vocab)
        for batch in batches:
            for part in small_batches(batch):
                ids = id_lists(encoder.encode(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, decode(vocab, ids)], ["doc_id", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, ids array<int>, decoded string"))


def id_lists(ids: Iterator[np.ndarray]) -> pa.ListArray:
    rows = list(ids)
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))
