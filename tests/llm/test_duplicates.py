"""Near duplicates and repeated text against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from coursetrail.llm import jaccard_join, phrase_dedup, recurrence, suffix_dedup
from coursetrail.llm.components import connected_components
from samples import sentence


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def groups_of_all_pairs(texts):
    """(set size, smallest id of the group) of every text, by comparing each with each."""
    sets = {k: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for k, t in texts.items()}
    group = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_groups_are_those_of_all_pairs(docs, texts):
    expected = groups_of_all_pairs(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join_near_duplicates(docs).collect()} == expected
    assert len({g for _, g in expected.values()}) < len(expected)


def test_groups_within_a_crowd_of_variants(spark):
    """Variants of one text share most lists, but only some are alike enough; some share rare changes."""
    rng = random.Random(11)
    base, texts = sentence(rng, 150).split(), {}
    for k in range(260):
        source = texts[rng.randrange(k)].split() if k % 4 == 3 else base
        changed = set(rng.sample(range(len(source)), rng.randint(1, 7)))
        texts[k] = " ".join(sentence(rng, 1) if i in changed else w for i, w in enumerate(source))
    expected = groups_of_all_pairs(texts)
    sizes = Counter(g for _, g in expected.values())
    assert max(sizes.values()) > jaccard_join.LONG_LIST and len(sizes) > 20
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join_near_duplicates(docs).collect()} == expected


def test_only_ascii_blanks_part_words():
    assert phrase_dedup.split_words("  um\tdois\n\x0btr\u00eas\u00a0e \x0c\rmeio\x1c\u2003 ") == ["um", "dois", "tr\u00eas\u00a0e", "meio\x1c\u2003"]
    assert phrase_dedup.split_words(None) == phrase_dedup.split_words(" \n") == []


def test_passages_that_recur_go(docs, texts):
    size = 35
    seen = Counter(tuple(w[i:i + size]) for t in texts.values() for w in [words(t)] for i in range(len(w) - size + 1))
    for r in phrase_dedup.remove_passages(docs).collect():
        w = words(texts[r.doc_id])
        gone = {k for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for k in range(i, i + size)}
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_bytes_that_an_earlier_place_holds_go(docs, texts):
    size, seen, expected = 100, set(), {}
    for k in sorted(texts):
        data, gone = (texts[k] or "").encode(), set()
        for i in range(len(data) - size + 1):
            gone.update(range(i, i + size)) if data[i:i + size] in seen else seen.add(data[i:i + size])
        expected[k] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(data) if i not in gone))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert found == expected


@pytest.mark.parametrize(("by_words", "in_pieces"), [(True, False), (False, False), (False, True)])
def test_a_common_line_in_many_texts_is_not_compared_in_one_task(spark, by_words, in_pieces):
    rng = random.Random(4)
    line = sentence(rng, 12)
    ends = [sentence(rng, 30) for _ in range(60)]
    texts = {k: f"{sentence(rng, 30)} {line} {ends[k % 60] if k % 20 == 0 else sentence(rng, 30)}" for k in range(1_300)}
    if by_words:
        size, described = 35, (phrase_dedup.window_hashes(35), phrase_dedup.recurring_windows, phrase_dedup.listed_hashes)
        windows = recurrence.Windows(size, phrase_dedup.ANCHOR_WORDS, words=True)
    else:
        size, described = 100, (suffix_dedup.context_bytes(100), suffix_dedup.repeated_windows, suffix_dedup.window_hashes(100))
        windows = recurrence.Windows(size, suffix_dedup.ANCHOR_BYTES, words=False)
    describe, compare, tell = described
    crowd = 10 if in_pieces else 100
    cut = suffix_dedup.pieces_of_contexts(size) if in_pieces else None

    def compare_few(contexts):
        assert contexts["hash"].value_counts().max() <= crowd
        return compare(contexts)

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    stretches = recurrence.recurring_stretches(docs, windows, describe, compare_few, tell, keep_first=not by_words, cut=cut, crowd=crowd)
    keys = {r.key: r.doc_id for r in docs.select("doc_id", recurrence.document_key().alias("key")).collect()}
    found = {keys[r.key]: {i for s in r.stretches for i in range(s.start, s.end)} for r in stretches.collect()}
    items = {k: words(t) if by_words else t.encode() for k, t in texts.items()}
    places = {}
    for k, x in items.items():
        for i in range(len(x) - size + 1):
            places.setdefault(tuple(x[i:i + size]), []).append((k, i))
    expected = {}
    for p in places.values():
        for k, i in (p if by_words else p[1:]) if len(p) > 1 else []:
            expected.setdefault(k, set()).update(range(i, i + size))
    assert expected and found == expected


def test_contents_nobody_compares_are_not_shuffled(spark):
    places = spark.range(2000).select("id", (F.col("id") * 7919).alias("hash"), F.col("id").alias("context"), F.lit(b"text").alias("content"))
    several = places.where("id < 5").select("hash")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the anchors were too many to broadcast
    try:
        contents = recurrence.differing_contents(places, several)
        plan = contents._jdf.queryExecution().executedPlan().toString()
        assert {r.context for r in contents.collect()} >= set(range(5)) and contents.count() < 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_empty_and_repeated_rows(spark, docs):
    for run in (jaccard_join.join_near_duplicates, phrase_dedup.remove_passages, suffix_dedup.remove_repeats):
        assert run(docs.limit(0)).count() == 0
    text = "word " * 3 + " ".join(map(str, range(60)))
    twice = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert {r.n_removed for r in phrase_dedup.remove_passages(twice).collect()} == {63}
    assert sorted((r.doc_id or 0, r.n_removed) for r in suffix_dedup.remove_repeats(twice).collect()) == [(0, 0), (1, len(text)), (1, len(text))]
    assert [r.component_id for r in jaccard_join.join_near_duplicates(twice).orderBy("doc_id").collect()] == [None, 1, 1]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 90)], "a long, b long")
    assert {r.id: r.component for r in connected_components(links).collect()} == {**dict.fromkeys(range(1, 41), 1), 90: 90, 100: 90}
