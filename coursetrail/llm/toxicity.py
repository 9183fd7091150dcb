"""Toxicity: a support vector machine over a gapped-subsequence kernel with Nystroem landmarks.

Two words are alike as far as they share subsequences of three letters, each weighted down
by the letters it skips, so an insult spelt with inserted characters stays close to its
plain form. The machine is fitted on words: those of clean documents count as clean as often as
they occur there, and each toxic document holds some toxic words, which the fit finds by turns
among those that occur far more often in toxic documents. Because
the kernel has explicit features, the landmarks' weights fold into one table, and a task
scores every word of a text by a few look-ups per letter.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from coursetrail.llm.codepoints import Letters, letters, without_punctuation
from coursetrail.llm.textbytes import small_batches

#: Labelled documents of each class that the fit reads at most, chosen by a hash of the id.
TRAINING_DOCUMENTS = 2_000
LANDMARKS = 300
#: Clean words that one round of the fit compares with the toxic ones at most.
TRAINING_WORDS = 12_000
ROUNDS = 3
#: How many times as often a toxic word occurs in toxic documents as in clean ones, at least.
TOXIC_LIFT = 4
FEATURES = 1 << 17
DECAY = 0.75
_GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
_SLICE_BYTES = 256 << 10
_UNSEEN = dict.fromkeys(map(ord, string.punctuation))


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, int, float]]:
    """For each pattern of gaps: (feature at each position, letters spanned, weight)."""
    n = len(codes) - 4
    a, b, c = (codes * np.uint32(k) for k in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))
    for i, j in _GAPS:
        mixed = a[:n] + b[i : n + i] + c[j : n + j]
        mixed ^= mixed >> np.uint32(15)
        yield (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(15), j + 1, DECAY ** (j - 2)


def edged(texts: list[str | None]) -> Letters:
    """The texts without punctuation, with a blank before the first as well, and every blank the same.

    Words are then read with the blanks around them, so that how one begins and ends counts too.
    """
    part = without_punctuation(letters(texts))
    return Letters(np.concatenate([[np.uint32(32)], np.maximum(part.codes, 32)]), part.starts + 1, part.ends + 1)


def word_spans(part: Letters) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of code points above the space, with one blank on either side."""
    inside = np.concatenate([[False], part.codes > 32, [False]])
    return np.flatnonzero(inside[1:] & ~inside[:-1]) - 1, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1


def norms(lengths: np.ndarray) -> np.ndarray:
    """Root of the squared weights of all subsequences that fit in a word of each length."""
    return np.sqrt(sum(np.maximum(lengths - j, 0) * DECAY ** (2 * (j - 2)) for _, j in _GAPS) + 1.0)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, feature, weight) triples of the words' normalised kernel features."""
    part = edged(words)
    part = Letters(part.codes, part.starts - 1, part.ends + 1)
    lengths = part.ends - part.starts
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(owner)) + np.repeat(part.starts - (np.cumsum(lengths) - lengths), lengths)
    scale = 1 / norms(lengths)
    found = []
    for feature, span, weight in subsequences(part.codes):
        fits = place + span <= part.ends[owner]
        found.append((owner[fits], feature[place[fits]], weight * scale[owner[fits]]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


@dataclass
class ToxicityModel:
    """``weights`` scores a word's subsequences; ``scale`` turns a text's two highest words into a probability."""

    weights: np.ndarray
    bias: float
    scale: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        owner, feature, weight = word_features(words)
        return np.bincount(owner, weights=self.weights[feature] * weight, minlength=len(words)) + self.bias

    def top_scores(self, texts: list[str | None]) -> np.ndarray:
        """The highest and the second highest word score of each text, -2 where there is no such word."""
        part = edged(texts)
        starts, ends = word_spans(part)
        if not len(starts):
            return np.full((len(texts), 2), -2.0)
        total = np.zeros(len(starts))
        table, by_span = self.weights.astype(np.float32), {}
        for feature, span, weight in subsequences(part.codes):
            by_span[span] = by_span.get(span, 0) + table[feature] * np.float32(weight)
        for span, values in by_span.items():  # a subsequence counts for the word that holds all of its letters
            sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
            last = np.minimum(np.maximum(ends - span + 1, starts), len(values))
            total += sums[last] - sums[np.minimum(starts, len(values))]
        scores = np.clip(total / norms(ends - starts) + self.bias, -2.0, 2.0)
        text_of = np.searchsorted(part.starts, starts + 1, side="right") - 1
        present, first = np.unique(text_of, return_index=True)
        top = np.full((len(texts), 2), -2.0)
        top[present, 0] = np.maximum.reduceat(scores, first)
        highest = np.flatnonzero(scores == top[text_of, 0])
        scores[highest[np.unique(text_of[highest], return_index=True)[1]]] = -2.0
        top[present, 1] = np.maximum.reduceat(scores, first)
        return top

    def score(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(self.top_scores(texts) @ self.scale[:2] + self.scale[2])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class Landmarks:
    """Features of the landmark words, one word per column; only features that some landmark has take a row."""

    used: np.ndarray
    row_of: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Landmarks:
        owner, feature, weight = word_features(words)
        used, row = np.unique(feature, return_inverse=True)
        table = np.zeros((len(used) + 1, len(words)), dtype=np.float32)  # the last row is for all other features
        np.add.at(table, (row, owner), weight)
        row_of = np.full(FEATURES, len(used), dtype=np.int32)
        row_of[used] = np.arange(len(used))
        return cls(used, row_of, table)

    def kernel(self, words: list[str]) -> np.ndarray:
        """Kernel of each word with each landmark."""
        out = np.zeros((len(words), self.table.shape[1]), dtype=np.float32)
        for k in range(0, len(words), 128):
            owner, feature, weight = word_features(words[k : k + 128])
            order = np.argsort(owner, kind="stable")
            rows = self.table[self.row_of[feature[order]]] * weight[order, None].astype(np.float32)
            present, first = np.unique(owner[order], return_index=True)
            if len(present):
                out[k + present] = np.add.reduceat(rows, first, axis=0)
        return out

    def folded(self, share: np.ndarray) -> np.ndarray:
        """Weight of every feature when each landmark counts with its ``share``."""
        weights = np.zeros(FEATURES)
        weights[self.used] = self.table[:-1] @ share
        return weights


def squared_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Linear support vector machine with squared hinge loss by Newton steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    keep = ridge * weight.sum() / 100 * np.eye(x.shape[1])
    keep[-1, -1] *= 1e-3
    for _ in range(12):
        active = y * (x @ w) < 1
        xa = x[active] * weight[active, None]
        new = np.linalg.solve(xa.T @ x[active] + keep, xa.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def marks_toxic(in_toxic: int, in_clean: int, share: float) -> bool:
    """Whether a word is in far more toxic documents than their ``share`` explains, by three standard deviations.

    A word that no clean document holds may be toxic however rare it is.
    """
    n = in_toxic + in_clean
    return not in_clean or (in_toxic * (1 - share) >= TOXIC_LIFT * in_clean * share
                            and in_toxic > n * share + 3 * (n * share * (1 - share)) ** 0.5)


def fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """A model from labelled texts. Without both classes every text scores the share of toxic ones."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    flat = ToxicityModel(np.zeros(FEATURES), -1.0, np.array([0.0, 0.0, np.log((share + 1e-3) / (1 - share + 1e-3))]))
    once: dict[str, str] = {}  # texts share their words' memory
    bags = [sorted({once.setdefault(w, w) for w in t.lower().translate(_UNSEEN).split()}) for t in texts]
    in_clean = Counter(w for words, t in zip(bags, toxic, strict=True) if not t for w in words)
    in_toxic = Counter(w for words, t in zip(bags, toxic, strict=True) if t for w in words)
    in_toxic = Counter({w: n for w, n in in_toxic.items() if marks_toxic(n, in_clean[w], share)})
    if not in_clean or not in_toxic:
        return flat
    common = [w for w, n in in_toxic.most_common(TRAINING_WORDS // 4) if n > 1] or sorted(in_toxic)[:TRAINING_WORDS // 4]
    clean = sorted(in_clean, key=lambda w: (-in_clean[w], w))
    picked = np.random.default_rng(7).permutation(len(clean))
    hard: list[str] = []
    model = flat
    for _ in range(ROUNDS):
        marks = common[: LANDMARKS // 2] + hard[: LANDMARKS // 4]
        marks += clean[: LANDMARKS - len(marks)]
        landmarks = Landmarks.of(marks)
        among = landmarks.kernel(marks).astype(float)
        values, vectors = np.linalg.eigh((among + among.T) / 2 + 1e-3 * np.eye(len(marks)))
        whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
        others = list(dict.fromkeys(clean[: TRAINING_WORDS // 4] + hard + [clean[i] for i in picked[: TRAINING_WORDS // 4]]))
        x = landmarks.kernel(common + others) @ whiten
        y = np.repeat([1.0, -1.0], [len(common), len(others)])
        times = np.array([in_toxic[w] for w in common], dtype=float)
        often = np.sqrt([in_clean[w] for w in others])
        w = squared_hinge(x, y, np.concatenate([times * often.sum() / times.sum(), often]))
        model = ToxicityModel(landmarks.folded(whiten @ w[:-1]), float(w[-1]), flat.scale)
        scores = np.concatenate([model.word_scores(clean[k : k + 4_000]) for k in range(0, len(clean), 4_000)])
        hard = list(dict.fromkeys([clean[i] for i in np.argsort(-scores)[: TRAINING_WORDS // 6]] + hard))
        # Each toxic text vouches for its highest words; those are the toxic words of the next round.
        every = sorted(in_toxic)
        of = {w: v for k in range(0, len(every), 4_000) for w, v in zip(every[k : k + 4_000], model.word_scores(every[k : k + 4_000]).tolist(), strict=True)}
        found = Counter(w for words, t in zip(bags, toxic, strict=True) if t
                        for w in sorted((w for w in words if w in of), key=lambda w: -of[w])[:3] if of[w] > 0)
        in_toxic.update({w: 0 for w in found})
        common = [w for w, _ in found.most_common(TRAINING_WORDS // 4)] or common
    scores = np.concatenate([model.top_scores(texts[k : k + 100]) for k in range(0, len(texts), 100)])
    top = np.hstack([scores, np.ones((len(texts), 1))])
    scale = np.array([1.0, 1.0, 0.0])
    balance = np.where(toxic, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    for _ in range(30):  # logistic regression by Newton steps
        p = sigmoid(top @ scale)
        gradient = top.T @ (balance * (p - toxic)) + 0.05 * scale
        curve = (top * (balance * p * (1 - p))[:, None]).T @ top + 0.05 * np.eye(3)
        scale = scale - np.linalg.solve(curve, gradient)
    return ToxicityModel(model.weights, model.bias, scale)


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fits on at most ``documents`` labelled rows of each class; null labels, ids and texts teach nothing.

    A document labelled twice counts as toxic if any of its labels says so.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    order = F.xxhash64("doc_id")
    chosen = (known.where("toxic = 1").orderBy(order, "doc_id").limit(documents)
              .unionByName(known.where("toxic = 0").orderBy(order, "doc_id").limit(documents)))
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toPandas()
            .drop_duplicates("doc_id").sort_values("doc_id"))
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy().astype(bool))


def score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each text is toxic. A null or empty text gets a low score as well."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, _SLICE_BYTES):
                scores = pa.array(shared.value.score(part.column(at).to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))



def without_toxic(docs: DataFrame, labels: DataFrame, from_score: float = 0.7) -> DataFrame:
    """``docs`` without those whose text is toxic, after a model fitted on ``labels``."""
    column = "_toxicity"
    return score(docs.drop(column), train(docs, labels), column).where(F.col(column) < from_score).drop(column)
