"""Corpus jobs: each takes a SparkSession and a folder of stored tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.alignment import align_tokens, link_counts, rate_links
from panelscore.llm.decontamination import find_leaks
from panelscore.llm.extraction import extract_pages
from panelscore.llm.mixing import mixing_plan
from panelscore.llm.near_duplicates import near_duplicate_groups
from panelscore.llm.neighbours import nearest_vectors
from panelscore.llm.quality import fit_quality, quality_score
from panelscore.llm.records import ALPHABETS, blanks_and_case_ignored, read_token_records, write_token_records
from panelscore.llm.repeats import remove_repeats
from panelscore.llm.sharding import shuffle_into_shards
from panelscore.llm.stored import Workspace
from panelscore.llm.tokenizing import tokenizer_file
from panelscore.llm.toxicity import fit_toxicity, toxicity_score
from panelscore.llm.url_filter import Rule, judge_urls
from panelscore.session import run_folder
from panelscore.sources import read_table


URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]
#: Documents whose hash leaves no remainder by this are held out of every training.
HELD_OUT = 5


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure models on."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % HELD_OUT == 0


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a uniform shuffle into 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(documents, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words a mix takes that weighs sources 3, 1, 2 in turn."""
    return mixing_plan(read_table(spark, tables_dir, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: size of its set of five-word shingles and the group of similar texts it is in."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: probability that it is of good quality, learned from the labels not held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    score = quality_score(fit_quality(documents, labels))
    return documents.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: probability that it is toxic, learned from the labels not held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    score = toxicity_score(fit_toxicity(documents, labels))
    return documents.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector id, by inner product."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, nearest=20)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path and whether its URL is allowed, by the longest rule or by its words."""
    pages = judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page: the text of its article, without menus, adverts, forms, comments and other surroundings."""
    return extract_pages(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the edits between it and the passage."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes and runs removed because a document with a smaller id has them too, and a digest of the rest."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how a byte-level and a piece tokenizer cut its text, and how usual the links of their tokens are."""
    aligned = align_tokens(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = Workspace(spark, "alignment").store(aligned.withColumn("groups_sha256", digest).drop("groups"), "texts")
    rated = rate_links(link_counts(aligned))("links", "times").alias("rated")
    return aligned.select("id", "n_a", "n_b", "groups_sha256", rated).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", F.col("rated.n_links").alias("n_groups"), "rated.*", "groups_sha256"
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the place, number and checksum of its token ids, read back from binary record files."""
    path = run_folder(spark, "token-records")
    documents, words = read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json")
    write_token_records(documents, path, words, end_id=2, width=2, read_alike=blanks_and_case_ignored, word_letters=ALPHABETS)
    return read_token_records(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )
