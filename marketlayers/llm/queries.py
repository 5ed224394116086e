"""One function for each operator: applies it to its whole table in a folder of Parquet tables.

Long results (texts, token ids) are returned as SHA-256 digests; the operators return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlayers.llm import quality_rules as quality
from marketlayers.llm.byte_pairs import round_trip
from marketlayers.llm.byte_repeats import remove_repeated_bytes
from marketlayers.llm.infill import fill_in_middle, restored
from marketlayers.llm.languages import identify_languages, learn
from marketlayers.llm.mixing import mix_sources
from marketlayers.llm.near_text import near_duplicates
from marketlayers.llm.near_vectors import near_vectors
from marketlayers.llm.page_text import main_text
from marketlayers.llm.recurrent_lm import score_texts
from marketlayers.llm.token_alignment import align_tokens
from marketlayers.llm.url_rules import EXCEPTIONS, TOPICS, judge_urls, place_rule, topic_rule
from marketlayers.llm.word_repeats import remove_repeated_passages

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The two vocabularies whose tokens are aligned.
BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Hosts and paths to allow or block; see ``url_rules.place_rule``.
URL_RULES = (
    place_rule("allow", "com/"),
    place_rule("block", "example.com/en/"),
    place_rule("allow", "www.example.com/en/"),
    place_rule("block", "net/es/"),
    place_rule("block", "net/fr/"),
    *(topic_rule("block", *topic) for topic in TOPICS),
    *(topic_rule("allow", *topic) for topic in EXCEPTIONS),
)


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", *columns)


def rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document, to filter out what is no prose."""
    ledger = quality.rule_ledger(_documents(spark, root, "text"))
    base, prose = (quality.mask_of(quality.POLICIES[name]) for name in ("base-1", "prose-1"))
    return ledger.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(base)).alias("base_failed"), quality.passes(prose).alias("kept"),
        "failures", "n_lines", "n_doubled_words")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the ids of every document, and of the bytes they decode to."""
    decoded = round_trip(_documents(spark, root, "text"), rank_file())
    return decoded.select("row.doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to 100-byte strings that occur earlier."""
    left = remove_repeated_bytes(_documents(spark, root, "text"))
    return left.select("row.doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mix_sources(_documents(spark, root, "text", "source")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to passages of 20 words that occur earlier."""
    left = remove_repeated_passages(_documents(spark, root, "text"))
    return left.select("row.doc_id", F.col("n_units").alias("n_words"), "n_removed",
                       F.sha2("kept", 256).alias("kept_sha256"), "n_spans")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block every page, by its URL."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document; the one with the smallest id is kept."""
    groups = near_duplicates(_documents(spark, root, "text"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding, whatever its label; the smallest id of a group is kept."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return near_vectors(vectors).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, and how many of its blocks repeat on the host."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them, and by word counts."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(_documents(spark, root, "text"), held_out).withColumnRenamed("id", "doc_id")


def infilled_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with a run of its lines moved to the end, to train filling in; half of them suffix first."""
    made = fill_in_middle(_documents(spark, root, "text"))
    return made.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones; ``decided`` if no other is close."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    known = learn(_documents(spark, root, "text", "lang").where(~held_out))
    found = identify_languages(_documents(spark, root, "text").withColumn("held_out", held_out), known)
    return found.select("row.doc_id", "row.held_out", F.col("nearest").alias("lang_pred"), "score",
                        (F.col("lang") == F.col("nearest")).alias("decided"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies cover each other in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in (BYTE_VOCABULARY, PIECE_MODEL))
    aligned = align_tokens(_documents(spark, root, "text"), *files)
    return aligned.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
