"""Named jobs over a corpus folder: each takes (spark, folder) and returns the operator's result per row of the table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Stages, fresh_dir
from . import (
    frames, fuzzy_lines, kd_shards, language_id, merkle, near_duplicates, phrase_index, pivot_table, quality, source_mixture, token_counts,
    vector_search, web_archive,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document by a model learned from four of five folds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.train_quality(docs, labels.filter(_fold(5) != 0))
    return quality.score_quality(docs, weights).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def kd_tree_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 8 shards of near equal bytes."""
    shards = kd_shards.kd_tree_shards(_table(spark, folder, "documents"), 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document and mark those above 512."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document by models learned from two of three folds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = language_id.learn_languages(docs.filter(_fold(3) != 1))
    return language_id.identify(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles overlap by 85 percent or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words of each document that lie in ten-word runs of benchmark items."""
    found = phrase_index.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that sources have the weights 1, 2, 3 in turn, none repeated more than 3 times."""
    return source_mixture.mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 5 nearest other vectors of every fiftieth vector."""
    vectors = vector_search.usable_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return vector_search.search(vectors, vectors.filter("id % 50 = 0"), 5)


def fuzzy_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Find the lines of each document that repeat lines kept elsewhere."""
    return fuzzy_lines.repeated_lines(_table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to an archive, read it back and report the payload of every page."""
    archive = fresh_dir(spark, "web-archive")
    web_archive.write_archive(_table(spark, folder, "pages"), archive)
    return web_archive.archive_digests(spark, archive)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 5 largest inner products of every fiftieth vector with the others, on components in 256ths."""
    vectors = pivot_table.whole_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", 256)
    return pivot_table.search(vectors, vectors.filter("id % 50 = 0"), 5)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest all documents into one root, and show for each whether its proof notices a changed `n_chars`.

    The change is made for a seventh of the documents, in what is compared with the manifest, not in the manifest.
    """
    docs = _table(spark, folder, "documents")
    row = lambda n_chars: merkle.row_digest(*(F.col(c) for c in ("doc_id", "source", "lang")), n_chars, F.col("text"))
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, row(F.col("n_chars") + 1))
    leaves = docs.select("lang", "doc_id", row(F.col("n_chars")).alias("leaf"), changed.alias("changed"))
    proved = merkle.manifest(leaves, "lang", "doc_id", "leaf")
    proved = proved.withColumn("folded_root", merkle.folded(F.coalesce("changed", "leaf")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange all documents for filling in their middle, and report digests of the new texts and of the restored ones."""
    stored = Stages(spark, "text-frames").write(frames.compress_texts(_table(spark, folder, "documents")))
    return frames.fill_in_middle(stored).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", frames.frames_digest().alias("output_sha256"), frames.restored_digest().alias("restored_sha256")
    )
