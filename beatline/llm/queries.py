"""The operators applied to whole tables of one folder.

Each query takes ``(spark, data_dir)`` and returns plain columns: ids,
counts, verdicts and digests of what the operator found.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm import bpe, chat, collocations, line_dedup, mixing, ngram_join, quality, secrets, suffix_dedup, toxicity, vector_dedup, whitening
from beatline.llm.storage import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the fixed kinds' spans, and all spans."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in ("assign", "access", "hex")]
    counts = [(F.size("base") - n).cast("long").alias(f"n_{k}") for n, k in zip(counts, ("assign", "access", "hex"), strict=True)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.listed(F.col("base")), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
        "n_live",
        "n_copied",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a mix that holds the sources' smoothed shares."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mixed_rows(docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, labels.where(~held_out))
    scores = docs.select("doc_id", held_out.alias("held_out"), toxicity.scored(model, F.col("text")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal embeddings: links, component and whether the vector stays."""
    return vector_dedup.near_vectors(_table(spark, data_dir, "embeddings"))


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select("doc_id", "n_deleted_lines", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes the fixed and the adaptive rules."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    measures = stored(quality.measured(docs).drop("text"), "text-measures")
    judged = quality.judged(measures, quality.adaptive_limits(measures))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_upper")


def ngram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 percent the same."""
    return ngram_join.jaccard_components(_table(spark, data_dir, "documents"), words=3, percent=90, carried=4)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's side."""
    return chat.render_perspectives(_table(spark, data_dir, "conversations"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.encoded(docs, ranks_path())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each embedding and leading component, with the share of variance that the component explains."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors, components=32, scale=64, offset=1_000_000)
    error = whitening.identity_error(vectors, model)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(_table(spark, data_dir, "documents"), top=2000)


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur more than once."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    rest = suffix_dedup.remove_repeats(docs, length=400)
    n_bytes, n_kept = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), F.octet_length("kept")
    return rest.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - n_kept).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
