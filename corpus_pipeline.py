"""From raw documents to shards for training: keep known languages, drop copies and benchmark text, mix, shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportloom.llm import kd_shards, language_id, near_duplicates, phrase_index, source_mixture
from reportloom.llm.prefilter import rows_without_ids
from reportloom.session import Stages

SHARDS = 8


def stage_rows(spark: SparkSession, ids: DataFrame) -> DataFrame:
    """Write a table of ids once, as it is read several times."""
    return Stages(spark, "corpus-ids").write(ids)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is in a learned language; texts that are null or without letters go."""
    model = language_id.learn_languages(docs)
    unknown = stage_rows(spark, language_id.identify(docs, model).filter("lang_pred = 'und'").select("doc_id"))
    return rows_without_ids(docs, unknown, "doc_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = stage_rows(spark, near_duplicates.near_duplicates(docs, percent=80).filter("not kept").select("doc_id"))
    return rows_without_ids(docs, copies, "doc_id")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = stage_rows(spark, phrase_index.benchmark_overlap(docs, benchmark).filter("contaminated").select("doc_id"))
    return rows_without_ids(docs, leaks, "doc_id")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights; a document taken twice is two rows.

    Rows that share an id are taken alike: as often as the one of them that is taken most.
    """
    taken = source_mixture.mix_sources(docs).filter("repeats > 0").groupBy("doc_id").agg(F.max("repeats").alias("repeats"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(taken, "doc_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row to a shard and a slot in it."""
    return kd_shards.kd_tree_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_text),
    ("source_mixture", mix_by_source),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage is written and read again as the next one's input."""
    stages = Stages(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        done = stages.write(stage(spark, docs, sf_dir))
        stages.drop(docs)
        docs = done
    return docs
