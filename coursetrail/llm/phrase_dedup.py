"""Removes passages that recur anywhere in the corpus, located by repeated-phrase automata.

Passages are confirmed first: windows of words that start in more than one place. Each task then
compiles the confirmed passages of its shard of documents into an Aho-Corasick automaton
and streams the documents through it, which finds every occurrence in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from coursetrail.llm.recurrence import Anchors, Windows, document_key, recurring_stretches
from coursetrail.llm.textbytes import Texts, small_batches, stretch_hashes

#: Words of a passage.
PASSAGE_WORDS = 35
ANCHOR_WORDS = 10
#: Text that shares one automaton.
SHARD_BYTES = 1 << 20


def window_hashes(size: int):
    def describe(texts: Texts, a: Anchors, some: np.ndarray) -> list[bytes]:
        return [stretch_hashes(a.sums, np.arange(f, f + n), np.arange(f + size, f + n + size)).tobytes()
                for f, n in zip(a.first[some].tolist(), a.count[some].tolist(), strict=True)]
    return describe


def listed_hashes(contents: list[bytes], count: np.ndarray) -> np.ndarray:
    """The hashes of all windows of some contexts, as ``window_hashes`` described them."""
    return np.frombuffer(b"".join(contents), dtype=np.uint64)


def recurring_windows(contexts: pd.DataFrame) -> list[np.ndarray]:
    """For each context, which of its windows start in more than one place."""
    count = contexts["count"].to_numpy()
    hashes = listed_hashes(contexts["content"], count)
    _, which = np.unique(hashes, return_inverse=True)
    places = np.bincount(which, weights=np.repeat(contexts["times"].to_numpy(), count))
    return np.split(places[which] > 1, np.cumsum(count)[:-1])


def phrases(words: list[str], stretches: list[dict], size: int) -> Iterator[str]:
    """The confirmed passages of one document: each stretch laid out in pieces of ``size`` words."""
    for s in stretches:
        last = s["end"] - size
        yield from (" ".join(words[k : k + size]) for k in (*range(s["start"], last, size), last))


def split_words(text: str | None) -> list[str]:
    """The words of a text. Replacing is much faster than ``str.translate``, which looks up each character beyond ASCII."""
    text = text or ""
    for blank in "\t\n\x0b\x0c\r":
        text = text.replace(blank, " ")
    return list(filter(None, text.split(" ")))


def mark_occurrences(texts: list[list[str]], passages: set[str]) -> list[np.ndarray]:
    """For each text, which of its words an occurrence of a passage covers."""
    automaton = ahocorasick.Automaton()
    for p in passages:
        automaton.add_word(f" {p} ", len(p))
    if passages:
        automaton.make_automaton()
    out = []
    for words in texts:
        steps = np.zeros(len(words) + 1, dtype=np.int32)
        if passages and words:
            found = [(end - n, end) for end, n in automaton.iter(f" {' '.join(words)} ")]
            if found:
                begins = np.cumsum([1, *(len(w) + 1 for w in words)])
                spans = np.array(found)
                np.add.at(steps, np.searchsorted(begins, spans[:, 0]), 1)
                np.add.at(steps, np.searchsorted(begins, spans[:, 1]), -1)
        out.append(np.cumsum(steps[:-1]) > 0)
    return out


def remove_passages(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``kept`` (the words left, joined by spaces), ``n_words`` and ``n_removed``.

    Words are runs of characters other than space and the control characters 9 to 13. A word goes if a
    run of ``size`` words that covers it also starts anywhere else, in another row or further on in the
    same one. A null text counts as empty. Other columns are passed on,
    but for those that bear a new column's name.
    """
    docs = docs.drop(*("kept", "n_words", "n_removed"))
    found = recurring_stretches(docs, Windows(size, min(ANCHOR_WORDS, size), words=True),
                                window_hashes(size), recurring_windows, listed_hashes, keep_first=False)
    keyed = docs.withColumn("_key", document_key())
    joined = keyed.join(found.select(F.col("key").alias("_key"), F.col("stretches").alias("_stretches")), "_key", "left").select(*docs.columns, "_stretches")

    text_at = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, SHARD_BYTES):
                texts = [split_words(t) for t in part.column(text_at).to_pylist()]
                confirmed = part.column(part.num_columns - 1).to_pylist()
                passages = {p for words, s in zip(texts, confirmed, strict=True) if s for p in phrases(words, s, size)}
                # Any text that holds a passage has it confirmed, so the automaton can pass over the others.
                held = [i for i, s in enumerate(confirmed) if s]
                gone = dict(zip(held, mark_occurrences([texts[i] for i in held], passages), strict=True))
                kept = [" ".join([w for w, g in zip(words, gone[i].tolist(), strict=True) if not g] if i in gone else words)
                        for i, words in enumerate(texts)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(kept, pa.string()), pa.array([len(w) for w in texts], pa.int64()),
                     pa.array([int(gone[i].sum()) if i in gone else 0 for i in range(len(texts))], pa.int64())], [*part.schema.names[:-1], "kept", "n_words", "n_removed"])

    schema = StructType([*docs.schema.fields, StructField("kept", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return joined.mapInArrow(cut, schema)
