"""The operators applied to the tables of a folder, one result row per document or page.

Each function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail.llm import bpe, decontaminate, html_text, jaccard_join, language_id, link_trust, merkle, mixing, phrase_dedup, simhash, suffix_dedup, toxicity, whitening

#: Toxic probability from which a text counts as toxic.
TOXIC_FROM = 0.7
#: Weights of the sources in the mix, repeating.
SOURCE_WEIGHTS = (1, 2, 3)
#: Embeddings are whitened on a grid of so many steps to 1, counted from this origin, along so many directions.
GRID_STEPS, GRID_ORIGIN, DIRECTIONS = 64, 1_000_000, 16
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int, held_out: int) -> Column:
    """Whether a document is held out from training, by a checksum of its id; one without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == held_out, F.lit(False))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encode_and_decode(table(spark, folder, "documents"), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4, 2)
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model, [F.col("doc_id"), held_out.alias("held_out")])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3, 1)
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score(docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("string").alias("text")), model, "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's standing."""
    return link_trust.judge_urls(table(spark, folder, "pages"), URL_RULES).drop("url")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document, against an edited copy and the next document."""
    return simhash.compare_with_edits(table(spark, folder, "documents"))


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that recur in the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (phrase_dedup.remove_passages(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the byte strings that the corpus holds earlier."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (suffix_dedup.remove_repeats(docs)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return jaccard_join.join_near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return decontaminate.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The proof of every document in the corpus's manifest, and whether it exposes a changed text.

    To try the proofs, every third document has its capitals lower-cased after the manifest was made.
    """
    docs = table(spark, folder, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [*columns[:-1], F.translate("text", ascii_uppercase, ascii_lowercase)]
    found = F.when(fold(F.col("doc_id"), 3, 0), merkle.leaf_digest(changed))
    leaves = docs.select("doc_id", "lang", merkle.leaf_digest(columns).alias("leaf"), found.alias("found"))
    proofs = merkle.prove(leaves, "lang", "doc_id", carry=["doc_id", "found"])
    siblings = F.transform("siblings", lambda at: F.concat(at["left"], at["right"]))
    return (proofs.withColumn("folded_root", merkle.folded(F.coalesce("found", "leaf"), F.col("siblings")))
            .select("doc_id", "leaf", "subroot", "root", merkle.digest(F.concat_ws("", siblings)).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    mixed = mixing.mix(table(spark, folder, "documents"), lambda number: SOURCE_WEIGHTS[number % len(SOURCE_WEIGHTS)])
    taken = mixed.spans.groupBy(F.col("start").alias("at")).agg(F.sum("n_words").alias("taken"))
    return (mixed.documents.join(taken, F.when(F.col("size") > 0, F.col("start")) == F.col("at"), "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the strongest uncorrelated directions, one row for each direction.

    Entries are first put on a grid of whole numbers, which makes sums and distances exact. Embeddings with a missing
    or infinite entry are left out.
    """
    vectors = table(spark, folder, "embeddings")
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    on_grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID_STEPS) + GRID_ORIGIN)
    found = whitening.whiten(vectors.where(sound).select(F.col("vec_id").alias("id"), on_grid.alias("x")), DIRECTIONS)
    return (found.rows.select("id", "deviation", F.posexplode("whitened").alias("index", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("index") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation",
                    "whitened", F.array(*map(F.lit, found.explained))[F.col("index")].alias("explained"),
                    F.lit(found.identity_error).alias("identity_error")))
