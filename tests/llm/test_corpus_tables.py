"""Manifests, mixes and whitened vectors against plain versions over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from samples import sentence

from coursetrail.llm import merkle, mixing, whitening


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and proofs of a list of digests, level by level."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i:i + merkle.FAN_OUT] for i in range(0, len(digests), merkle.FAN_OUT)]
        for path, place in zip(paths, at):
            run, i = runs[place // merkle.FAN_OUT], place % merkle.FAN_OUT
            path.append(("".join(run[:i]), "".join(run[i + 1:])))
        digests, at = [sha("".join(run)) for run in runs], [place // merkle.FAN_OUT for place in at]
    return digests[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3}, {None: 1, "a": 1}, {None: 9, "B": 1, "a": 600, "é": 64, "𝔸": 65, "": 8, "c": 2, "d": 1, "z": 3}])
def test_proofs(spark, sizes):
    rows = [(part, i * 7, sha(f"{part} {i}")) for part, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "part string, tree long, leaf string").repartition(5)
    found = merkle.prove(leaves, "part", "tree", carry=["part", "tree"]).withColumn("folded", merkle.folded(F.col("leaf"), F.col("siblings")))
    parts = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    roots, proofs = {}, {}
    for part in parts:
        roots[part], paths = tree([sha(f"{part} {i}") for i in range(sizes[part])])
        proofs |= {(part, i * 7): path for i, path in enumerate(paths)}
    root, tops = tree([roots[p] for p in parts])
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        assert [tuple(s) for s in r.siblings] == proofs[r.part, r.tree] + tops[parts.index(r.part)]
        assert (r.subroot, r.root, r.folded) == (roots[r.part], root, root)


def test_proofs_of_nothing_and_of_equal_rows(spark):
    kind = "part string, id long, leaf string"
    assert merkle.prove(spark.createDataFrame([], kind), "part", "id").count() == 0
    same = merkle.prove(spark.createDataFrame([(None, None, sha("x"))] * 20, kind), "part", "id").withColumn("f", merkle.folded(F.col("leaf"), F.col("siblings")))
    assert [r.f == r.root for r in same.collect()] == [True] * 20


def test_leaves_tell_nulls_and_borders_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", None), (None, ""), ("é", "1")]
    digests = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(merkle.leaf_digest([F.col("a"), F.col("b")])).collect()]
    assert digests == [sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in row)) for row in rows]


def test_targets_share_out_what_small_sources_cannot_take():
    assert mixing.target_sizes([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert mixing.target_sizes([10, 1000, 0], [5, 1, 4]) == [30, 980, 0]
    assert mixing.target_sizes([], []) == []


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation(n):
    found = mixing.permuted(np.arange(n), n, 3)
    assert sorted(found) == list(range(n)) and (n < 64 or list(found) != list(range(n)))


def test_quotas_are_dealt_out_whole_and_evenly():
    dealt = mixing.split_quotas(np.array([1000, 1, 0, 333]), 7, 5)
    assert dealt.sum(axis=0).tolist() == [1000, 1, 0, 333]
    assert set(dealt.sum(axis=1)) <= {190, 191}


def test_mix(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), sentence(rng, rng.choice([0, 1, 30, 3000]))) for i in range(60)]
    rows += [(60, "tiny", "one word two\tthree"), (61, "empty", None), (62, "empty", " \n")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix(docs.repartition(4), lambda i: 1 + i % 3, block_words=16)
    words = {i: re.findall(mixing.WORD, text or "") for i, _, text in rows}
    documents, texts = mixed.documents.collect(), mixing.mixed_texts(docs, mixed).collect()
    assert {r.doc_id: r["size"] for r in documents} == {i: len(w) for i, w in words.items()}

    taken, uses = Counter(), defaultdict(Counter)
    for r in texts:
        assert f" {r.text} " in f" {' '.join(words[r.doc_id])} "
        taken[r.doc_id] += len(r.text.split(" "))
    by_source = Counter()
    for r in documents:
        by_source[r.source] += taken[r.doc_id]
        assert taken[r.doc_id] <= 3 * r["size"]
    for r in documents:
        assert abs(by_source[r.source] - r.target) <= 0.5
    for r in mixed.spans.collect():
        for w in range(r.first_word, r.first_word + r.n_words):
            uses[r.start][w] += 1
    assert all(max(u.values()) <= 3 for u in uses.values())
    shards = Counter()
    for r in texts:
        shards[r.shard] += len(r.text.split(" "))
    assert max(shards.values()) - min(shards.values()) <= 5 * 16
    again = mixing.mix(docs.repartition(9), lambda i: 1 + i % 3, block_words=16).spans.collect()
    assert sorted(again) == sorted(mixed.spans.collect())


def test_mix_of_nothing(spark):
    mixed = mixing.mix(spark.createDataFrame([], "doc_id long, source string, text string"), lambda i: 1)
    assert mixed.documents.count() == mixed.spans.count() == 0


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) * 50).astype(np.int64) + 1_000_000
    x[:, 5] = x[:, 0] * 2  # a direction without variance
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, x[0].tolist()) for i in range(300)]  # copies have no weight
    rows += [(2000, None), (2001, [1, 2]), (2002, [1, 2, 3, None, 5, 6])]
    found = whitening.whiten(spark.createDataFrame(rows, "id long, x array<long>").repartition(3), 6)
    got = {r.id: r for r in found.rows.collect()}
    assert set(got) == {i for i, _ in rows if i < 2000} and found.n == 700 and len(found.explained) == 5
    assert math.isclose(sum(found.explained), 1) and found.identity_error < 1e-9
    total = x.sum(axis=0)
    assert all(got[i].deviation == sum((700 * int(a) - int(s)) ** 2 for a, s in zip(v, total)) for i, v in enumerate(x))
    z = np.array([got[i].whitened for i in range(700)])
    assert np.allclose(z.T @ z / 700, np.eye(5), atol=1e-9) and np.allclose(got[1005].whitened, z[0])
    variances = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:5]
    assert np.allclose(found.explained, variances / variances.sum())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [5, 5])], [(1, [5, 5]), (2, [5, 5])], [(1, [])]])
def test_too_few_vectors(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "id long, x array<long>"), 4).rows.count() == 0
