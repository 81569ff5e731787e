"""Corpus jobs as functions of a session and a folder of input tables; each covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm import host_quality, language_model, minhash_groups as minhash, mixture_raking, mixture_shards, periodic_runs, rating_model, shingle_join, site_lines, template_leaks, token_counts, word_topics
from shopsignal.llm.tables import stored


#: The share of all words that stays when the mixture is evened out.
MIXTURE_WORDS = 0.8


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, their own and their source's."""
    judged = host_quality.judge_documents(_read(spark, folder, "documents"))
    return judged.select("doc_id", *host_quality.STATISTICS, "base_failed", "host_failed", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return template_leaks.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards differ by one row at most and mix sources alike."""
    text = F.coalesce("text", F.lit(""))
    documents = _read(spark, folder, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = mixture_shards.assign_shards(documents, 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return shingle_join.similarity_groups(_read(spark, folder, "documents"))


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by its word pairs, and whether it is the one that stays."""
    return minhash.near_duplicate_groups(_read(spark, folder, "documents"))


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's visible text without the lines that its host repeats."""
    pages = _read(spark, folder, "pages").select("page_id", site_lines.page_host("url").alias("host"), site_lines.page_text("html").alias("text"))
    return site_lines.drop_site_lines(pages, "page_id", "host", "text")


def _with_mixture(documents: DataFrame) -> DataFrame:
    read = word_topics.text_topic(documents, word_topics.learn_topics(documents))
    return documents.select("*", read.alias("_read")).select("*", F.col("_read.words").alias("_words"), F.col("_read.topic").alias("_topic"))


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rate of every document under evened-out sources, languages and topics, and the sample drawn."""
    documents = stored(_with_mixture(_read(spark, folder, "documents")).select("doc_id", "source", "lang", "_topic", "_words"), "text-topics")
    rated = mixture_raking.sampling_rates(documents, ["source", "lang", "_topic"], "_words", keep=MIXTURE_WORDS, within={"_topic": "lang"})
    return rated.select("doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_words").alias("n_words"), "sampling_rate", mixture_raking.sampled(rated).alias("sampled"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document; ``tokenizers`` is a folder, by default that of TOKENIZER_DIR."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_read(spark, folder, "documents").select("doc_id", "text"), model)


def _rating_model(spark: SparkSession, documents: DataFrame, folder: str) -> rating_model.RatingModel:
    """Grades: 0 poor, 1 well written but toxic, 2 good."""
    labels = _read(spark, folder, "labels").select("doc_id", F.expr("if(quality = 1, 2 - toxic, 0)").alias("grade"))
    return rating_model.learn_ratings(documents, labels, "grade", 3)


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, the chance that it has the best one, and whether to keep it."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    return rating_model.rate_texts(documents, _rating_model(spark, documents, folder)).drop("text")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from training."""
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(_read(spark, folder, "documents").select("doc_id", "text"), held_out)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` that the rating model gives the best grade."""
    return rating_model.rate_texts(docs, _rating_model(spark, docs, folder)).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without near duplicates."""
    return shingle_join.first_of_each_group(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without benchmark items."""
    return template_leaks.without_leaks(docs, _read(spark, folder, "benchmark"))


def keep_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample of ``docs`` with evened-out sources, languages and topics."""
    rated = mixture_raking.sampling_rates(_with_mixture(docs), ["source", "lang", "_topic"], "_words", keep=MIXTURE_WORDS, within={"_topic": "lang"})
    return rated.where(mixture_raking.sampled(rated)).select(*docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with the shard and slot of each."""
    return mixture_shards.assign_shards(docs)


def run_digests(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one that repeats most, and hashes of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(documents)
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    most = F.expr("array_max(transform(runs, r -> struct(r.length / r.period as copies, -r.start as first, -r.period as short, r as run))).run")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    exponent = F.expr("1000 * most.length div most.period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "most.start", "most.length", "most.period", exponent, "runs_sha256", "collapsed_sha256")
