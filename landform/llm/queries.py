"""Jobs over the tables of a data folder: each applies one operator to a whole table and returns its digest.

The tokenizer file is found in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landform.llm import chats, decontamination, hard_negatives, language_id, language_model, mixing, near_copies, packing, passages, spelling, token_files, top_k, url_filter
from landform.sources.writers import stored as written
from landform.session import new_run_dir


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Stable fold of a row, from 0, by the checksum of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the token files of all documents, and a checksum of its ids."""
    path = new_run_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, data_dir, "documents"), path, tokenizer_file())
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier one holds too, and what is left of it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = passages.remove_repeated_passages(docs)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return kept.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = language_id.fit(docs.where(~F.col("held_out")), order_column="doc_id")
    return language_id.identify(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document by word counts and by the language model, learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 5) != 1).alias("learn"))
    return language_model.score_texts(docs, "learn").select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    _, groups = near_copies.near_copy_groups(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select(F.col("id").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 1,024 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_file()).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    found = top_k.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format all conversations, write them, and digest what is read back."""
    path = new_run_dir(turns.sparkSession, "chats")
    chats.format_chats(turns).write.parquet(path)
    return chats.chat_digests(turns.sparkSession.read.parquet(path))


ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by the rules above and by its host's neighbours."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), ALLOWED, BLOCKED).select("page_id", "host", "path", "rule", "verdict")


def hundredth_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector."""
    return hard_negatives.mine(embeddings, F.col("vec_id") % 100 == 0)


def word_forms(documents: DataFrame) -> DataFrame:
    """Likely form of every word that the documents hold at least three times."""
    return spelling.spelling_variants(spelling.vocabulary(documents))


SOURCE_WEIGHTS = (5, 2, 1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by the weights above takes, repeats counted."""
    docs = written(_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size")), "document-sizes")
    sources = mixing.ranked_weights(docs.groupBy("source").agg(F.sum("size").alias("source_size")), SOURCE_WEIGHTS)
    mix = mixing.copies(docs, mixing.source_targets(sources))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
