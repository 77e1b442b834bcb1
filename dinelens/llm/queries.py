"""Each corpus operator with production parameters, as a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelens.llm import (
    alignment, ann, language_id, lm_scoring, minhash, mixing, pieces, quality_rules, sharding, simhash, token_files,
    toxicity, whitening,
)
from dinelens.llm.common import fold
from dinelens.session import new_work_dir, stage

TOXIC_FROM = 0.7


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from two of three folds of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    index = toxicity.learn_examples(docs, read_table(spark, root, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "evidence")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    dictionaries = language_id.learn_dictionaries(docs.where(~held_out))
    return language_id.identify_languages(docs.drop("lang"), dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "narrow")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), radius=2, shingle=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether it passes the length, repetition and quality rules."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rules = quality_rules.default_rules()
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = quality_rules.apply_rules(
        quality_rules.measure_texts(docs), rules, quality_rules.order_rules(docs, rules), settled=base_failed)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"),
                         (~base_failed & F.col("rejected_by").isNull()).alias("kept"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its probability and draw under tempered source, language and topic shares."""
    docs = read_table(spark, root, "documents")
    given = [c for c in docs.columns if c.lower() == "topic"]
    counted = mixing.count_tokens(docs.select("doc_id", "source", "lang", "text", *given))
    docs = mixing.add_topic(counted, keep_text=False)
    return mixing.draw_mixture(stage(docs.select("doc_id", "source", "lang", "topic", "n_tokens"), "mixing-documents"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether decoding gives the text back."""
    model = pieces.PieceModel.load(tokenizer_file("piece_bpe_32k.model"))
    encoded = pieces.encode_pieces(read_table(spark, root, "documents").select("doc_id", "text"), model)
    return pieces.decode_pieces(encoded, model).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def token_positions(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as binary token files and reads each document's position and checksum back."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(spark, folder)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of near equal bytes, with equal texts kept together."""
    return sharding.assign_shards(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth vec_id, by inner product."""
    return ann.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under a language model learned from nine of ten folds."""
    held_out = fold("doc_id", 10) == 0
    scored = lm_scoring.score_texts(read_table(spark, root, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *(c for c in scored.columns if c not in ("doc_id", "text")))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 32 directions of greatest variance, each scaled to variance one."""
    found = whitening.whiten(read_table(spark, root, "embeddings"))
    return found.select("vec_id", "n", "deviation", "explained", "identity_error",
                        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.col("explained")[F.col("at")].alias("explained"), "identity_error")


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of texts that share 85% of their five-word shingles; one of each group is kept."""
    return minhash.similar_documents(read_table(spark, root, "documents"), percent=85, shingle=5).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual these matches are in the corpus."""
    pair = alignment.TokenizerPair.load(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    aligned = alignment.align_tokens(read_table(spark, root, "documents").select("doc_id", "text"), pair)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stage(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return alignment.count_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
