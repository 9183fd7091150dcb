"""Language identification: multinomial naive Bayes over hashed character trigrams.

Spark counts the trigrams of every training text by language. The log-probability matrix,
``BUCKETS`` rows by one column per language, is broadcast, and each task scores its texts
by looking their trigrams up in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail.llm.codepoints import letters
from coursetrail.llm.textbytes import small_batches

#: Trigram hashes. The matrix holds this many numbers per language, whatever the corpus.
BUCKETS = 1 << 16
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_SLICE_BYTES = 256 << 10


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each trigram, text it belongs to). The last letters' trigrams end in blanks."""
    part = letters(texts)
    c = part.codes
    mixed = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77) + c[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    bucket = (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    lengths = part.ends - part.starts
    owner = np.repeat(np.arange(len(texts)), lengths)
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(len(owner)) + np.repeat(part.starts - offsets, lengths)
    return bucket[place], owner


@dataclass
class LanguageModel:
    """``log_probability[bucket, language]`` and ``prior[language]``."""

    languages: list[str]
    log_probability: np.ndarray
    prior: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its posterior probability for each text; ``und`` and 0 without letters or languages."""
        known = np.array([bool(t) and _LETTER.search(t) is not None for t in texts], dtype=bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bucket, owner = trigrams(texts)
        scores = np.stack([np.bincount(owner, weights=self.log_probability[:, k][bucket], minlength=len(texts))
                           for k in range(len(self.languages))], axis=1) + self.prior
        best = scores.argmax(axis=1)
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
                np.where(known, posterior, 0.0))


def train(docs: DataFrame) -> LanguageModel:
    """A model of the ``lang`` values of ``docs``; rows whose lang or text is null teach nothing.

    The driver receives one count per language and bucket at most, not per document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in small_batches(batch, _SLICE_BYTES):
                langs = part.column(1).dictionary_encode()
                bucket, owner = trigrams(part.column(0).to_pylist())
                lang_of = np.asarray(langs.indices)[owner]
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    sums = counts.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                    sums[:BUCKETS] += np.bincount(bucket[lang_of == k], minlength=BUCKETS)
                    sums[BUCKETS] += int((np.asarray(langs.indices) == k).sum())
        for lang, sums in counts.items():
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(sums[used])],
                                             ["lang", "bucket", "n"])

    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
            .select(F.col("text").cast("string"), F.col("lang").cast("string"))
            .mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[rows["bucket"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    smoothed = counts[:BUCKETS] + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)),
                         np.log(counts[BUCKETS] / max(counts[BUCKETS].sum(), 1)))


def identify(docs: DataFrame, model: LanguageModel, keep: list[Column]) -> DataFrame:
    """``keep``, ``lang_pred`` and ``score`` for every row of ``docs``; only its text decides the two."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    chosen = docs.select(F.col("text").cast("string"), *keep)
    kept = chosen.drop("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, _SLICE_BYTES):
                langs, scores = shared.value.predict(part.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(langs, pa.string()), pa.array(scores)],
                                                 [*part.schema.names[1:], "lang_pred", "score"])

    return chosen.mapInArrow(score, kept.schema.add("lang_pred", "string").add("score", "double"))
