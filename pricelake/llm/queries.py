"""The text operators applied to a folder of tables.

Every function takes the session and the folder that holds ``documents``,
``benchmark``, ``labels``, ``embeddings`` and ``conversations`` as Parquet
datasets, and covers its whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import (ball_tree, conversations, decontamination, filter_audit, importance, language_model, learned_partitions,
                           packing, quality, resharding, simhash, surrogates, token_files)

SHARDS = 16
END_ID = 1
# Surrogates depend on this secret; runs that share it agree on them.  Without
# it, every process draws its own.
SURROGATE_KEY_CONF = "spark.pricelake.surrogate.key"
_OWN_KEY = secrets.token_hex(32)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_CONF, None) or _OWN_KEY


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """The fold, 0 to parts - 1, that a document belongs to by its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(parts))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    return ball_tree.top_inner_products(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents moved from one shard per source to equal shards, fewest bytes moved."""
    source = F.regexp_extract("source", r"(\d+)$", 1)
    old = F.when(source != "", source.try_cast("long"))
    rows = resharding.reshard(_table(spark, root, "documents"), old, SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontamination.benchmark_overlap(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Documents as binary token files, described from these files."""
    return token_files.token_file_index(_table(spark, root, "documents"), tokenizer_path(), END_ID)


def private_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    """Documents with personal data and secrets replaced by surrogates."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, surrogate_key(spark))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), tokenizer_path(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Conversations that no longer one begins with, rendered for chat training."""
    return conversations.maximal_conversations(_table(spark, root, "conversations"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out."""
    scored = quality.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"), fold(4) != 2)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out."""
    scored = language_model.score_texts(_table(spark, root, "documents"), fold(5) != 1)
    return scored.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents weighed by their likeness to the benchmark; the best tenth is drawn."""
    return importance.importance_sample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector."""
    return learned_partitions.nearest_by_cosine(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


# What filter_overlap returns, by joining each text to the smallest id that holds it.
FILTER_OVERLAP_SQL = r"""
WITH d AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS t,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
m AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
    (CASE WHEN len(words) < 100 THEN 'A' ELSE '' END) ||
    (CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' ELSE '' END) ||
    (CASE WHEN 100 * (length(t) - length(regexp_replace(t, '[A-Z]', '', 'g'))) > 10 * length(t) THEN 'C' ELSE '' END) ||
    (CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' ELSE '' END) ||
    (CASE WHEN d.doc_id > min(d.doc_id) OVER (PARTITION BY t) THEN 'E' ELSE '' END) AS fails
  FROM d LEFT JOIN labels l ON l.doc_id = d.doc_id),
c AS (SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS g, count(*) FILTER (toxic) AS x FROM m GROUP BY ALL),
f AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
o AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS o FROM f a, f b, f c, f d, f e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
s AS (SELECT o, unnest(range(1, 6)) AS step FROM o),
r AS (
  SELECT *, substr(o, step, 1) AS own, contains(fails, substr(o, step, 1)) AS hit,
    regexp_matches(fails || ' ', '[' || left(o, step - 1) || '!]') AS gone FROM s, c)
SELECT part, o AS filter_order, step::int AS step,
  sum(CASE WHEN NOT hit AND NOT gone THEN n ELSE 0 END)::bigint AS kept,
  sum(CASE WHEN hit AND NOT gone THEN n ELSE 0 END)::bigint AS removed,
  sum(CASE WHEN hit AND gone THEN n ELSE 0 END)::bigint AS redundant,
  sum(CASE WHEN fails = own THEN n ELSE 0 END)::bigint AS unique_fails,
  sum(CASE WHEN hit AND NOT gone THEN g ELSE 0 END)::bigint AS good_lost,
  sum(CASE WHEN hit AND NOT gone THEN x ELSE 0 END)::bigint AS toxic_lost,
  (sum(sum(CASE WHEN hit AND NOT gone THEN n ELSE 0 END)) OVER (PARTITION BY part, own))::bigint AS shapley
FROM r GROUP BY part, o, step, own
"""


def filter_overlap(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove, together and alone, in every order, per language."""
    return filter_audit.filter_interactions(_table(spark, root, "documents"), _table(spark, root, "labels"))
