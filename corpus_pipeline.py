"""Prepares a documents table for language-model training, stage by stage.

Each stage takes what the one before it kept, as written files, and returns whole
documents; the last returns token ids.  `run` applies all stages to the documents
table of a folder, which also holds the labels for the toxicity examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelens.llm import language_id, mixing, pieces, simhash, toxicity
from dinelens.llm.queries import TOXIC_FROM, read_table, tokenizer_file
from dinelens.session import stage


def _set_apart(docs: DataFrame) -> DataFrame:
    """Documents under names of their own, so that no column can clash with a stage's, and each text is held once."""
    return docs.toDF(*(f"row {c}" for c in docs.columns))


def _restore(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*(F.col(f"`row {c}`").alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled examples don't mark as toxic."""
    index = toxicity.learn_examples(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(_set_apart(docs), index, text="row text")
    return _restore(scored.where(F.col("score") < TOXIC_FROM), docs)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; texts without letters go."""
    found = language_id.identify_languages(_set_apart(docs), language_id.learn_dictionaries(docs), text="row text")
    return _restore(found.where(~F.col("narrow")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id, or any if all are NULL."""
    groups = simhash.near_duplicate_groups(docs, radius=2, shingle=3)
    first = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")).select(
        F.coalesce("first.doc_id", F.lit(-1)).alias("id"), F.coalesce("first.text_hash", F.lit(0)).alias("hash"))
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(-1)).alias("id"),
                        F.coalesce(F.xxhash64("text"), F.lit(0)).alias("hash"))
    return keyed.join(first, ["id", "hash"], "left_semi").dropDuplicates(["id", "hash"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with tempered shares of sources, languages and topics."""
    given = [c for c in docs.columns if c.lower() == "topic"]
    wide = mixing.add_topic(mixing.count_tokens(docs.select(
        F.struct("*").alias("row"), "doc_id", "text", "source", "lang", *given)), keep_text=False)
    return mixing.draw_mixture(wide).where("drawn").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document."""
    model = pieces.PieceModel.load(tokenizer_file("piece_bpe_32k.model"))
    encoded = pieces.encode_pieces(docs.select("doc_id", "lang", "source", "text"), model)
    return encoded.select("doc_id", "lang", "source", "pieces", F.size("pieces").alias("n_pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of all documents that pass the stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
