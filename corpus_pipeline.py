"""From raw documents to shuffled training shards, one stored table per stage.

Poor texts go, one document of each group of near duplicates stays, documents that hold benchmark
items go, sources are mixed to their target weights, and the rest is dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.decontamination import without_leaks
from panelscore.llm.jobs import held_out
from panelscore.llm.mixing import mix
from panelscore.llm.near_duplicates import without_near_duplicates
from panelscore.llm.quality import fit_quality, quality_score
from panelscore.llm.sharding import shuffle_into_shards
from panelscore.llm.stored import Workspace
from panelscore.sources import read_table

#: Probability of good quality from which a document is kept.
GOOD_ENOUGH = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality_score(fit_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out())))
    return docs.where(score(F.col("text")) >= GOOD_ENOUGH)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out so that sources reach their target weights."""
    return mix(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in random order, with their shard and their slot in it; ``docs`` must be stored files as read."""
    return shuffle_into_shards(docs, shards=16, as_stored=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each writes its table, which the next one reads."""
    workspace = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = workspace.store(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
