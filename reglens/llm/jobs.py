"""The corpus operators applied to the tables of one snapshot folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reglens.llm import (decontaminate, languages, mixing, privacy, quality, sharding, simhash, suffix_tree,
                         token_counts, toxicity, warc)
from reglens.tables import read_table


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every web page as WARC records and report what the archives hold."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and group near-duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    return decontaminate.contamination(read_table(spark, tables_dir, "documents"),
                                       read_table(spark, tables_dir, "benchmark"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat and drop documents until each source weighs the square root of its size."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and judge it by its language's and source's usual values."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the terms that give it away."""
    return privacy.personal_data(read_table(spark, tables_dir, "documents"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; one fold of seven is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    scored = suffix_tree.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one fold of five is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = languages.fit_languages(docs.where(~held_out))
    return languages.with_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of five is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.with_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal every document to one of forty equal shards by its id alone, and say
    where it goes when a shard is added."""
    layout = sharding.even_layout(40)
    dealt = sharding.deal_to_shards(read_table(spark, tables_dir, "documents"), layout, sharding.with_new_region(layout))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
