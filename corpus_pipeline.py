"""A corpus for training language models, in stages from raw documents to tokens.

``STAGES`` lists the stages by name. Each takes the session, the documents that the stage before has
kept, and the folder of tables; it returns the documents that it keeps, with their columns unchanged
but for the texts that it edits. The last returns token counts and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlayers.llm import quality_rules as quality
from marketlayers.llm.byte_pairs import round_trip
from marketlayers.llm.columns import stored
from marketlayers.llm.mixing import mix_sources, take_mix
from marketlayers.llm.near_text import near_duplicates
from marketlayers.llm.queries import rank_file
from marketlayers.llm.word_repeats import remove_repeated_passages


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail no quality rule."""
    return quality.rule_ledger(docs).where(quality.passes(quality.mask_of(quality.POLICIES["prose-1"]))).select("row.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates(docs.select("doc_id", "text"))
    others = groups.where("id <> component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(others, "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 20 words that occur earlier, otherwise as they are; those left with no word go."""
    kinds = dict(docs.dtypes)
    left = remove_repeated_passages(docs, keep_space=True).where("n_removed < n_units").withColumn("text", F.col("kept").cast("string"))
    return left.select(*(
        F.col("text") if c == "text" else F.length("text").cast(kinds[c]).alias(c) if c == "n_chars" else F.col(f"row.`{c}`")
        for c in docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return take_mix(docs, mix_sources(docs.select("doc_id", "text", "source")))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its very text."""
    encoded = round_trip(docs.withColumn("digest", F.sha2("text", 256)), rank_file())
    return encoded.select("row.doc_id", "row.source", "n_tokens", "ids",
                          (F.sha2("decoded", 256) == F.col("row.digest")).alias("decodes"))


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_first_copies),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_to_targets),
    ("byte_pairs", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, each on the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
