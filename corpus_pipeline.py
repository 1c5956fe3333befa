"""From raw documents to a training corpus, one stage after the other.

Each stage takes all documents that the one before it kept, and its decisions
take effect in the documents it returns: texts without a recognisable language
go, one document of each group of near-duplicates stays, documents that hold
benchmark passages go, personal data is replaced in the texts, and sources are
repeated or thinned to their target weights.

Documents have a ``doc_id``, ``text``, ``lang`` and ``source``.  Other columns
pass through as they are, whatever their names; only ``n_chars`` follows a text
that changes.  Documents with a NULL or empty text have no language, so the first
stage drops them.  Rows are told apart by their place in their file, so missing
and repeated ids do no harm.  An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reglens.llm import decontaminate, languages, mixing, privacy, simhash
from reglens.llm.rows import as_files, row_place, without_rows
from reglens.session import remove_scratch, scratch_path
from reglens.tables import read_table

#: A text counts as being in a language when this share of its words is.
LEAST_LANGUAGE_SHARE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, or whose words are in no one language."""
    whole = docs.select(F.struct("*").alias("doc"), "text")  # whose columns the prediction can't touch
    found = languages.with_languages(whole, languages.fit_languages(docs))
    known = (F.col("lang_pred") != languages.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE)
    return found.where(known).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the
    smallest id, or one without an id if none has any."""
    docs = as_files(docs)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row_place().alias("place"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), id_col="key")
    return without_rows(docs, groups.where(F.col("key") != F.col("component_id")).select("key.place.*"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    docs = as_files(docs)
    found = decontaminate.contamination(docs.select(row_place().alias("place"), "text"),
                                        read_table(spark, sf_dir, "benchmark"), id_col="place")
    return without_rows(docs, found.where("contaminated").select("place.*"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that give it away, in every text."""
    clean = privacy.sanitise(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents until each source has its target weight."""
    return mixing.mix_sources(docs, copy_col=None)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data removal", remove_personal_data),
    ("source mixing", weigh_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a snapshot folder.

    Each stage's documents are written to the session's shared scratch folder
    and read again, so a later stage never repeats an earlier one.  What a stage
    left is removed once the next one has been written.
    """
    docs, done = read_table(spark, sf_dir, "documents"), None
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if done:
            remove_scratch(spark, done)
        done = path
    return docs
