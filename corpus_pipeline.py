"""The corpus pipeline: from raw documents to the token ids of a training mixture.

Each stage takes the documents that the stage before it kept, and its result is written to shared
storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import bpe, jobs, language, mixing, quality, simhash
from tillcast.llm.tables import packed, staged


#: Whole texts that pass between Spark and a Python worker at once. Spark's default of 10,000 holds several times
#: that many megabytes in both, stage after stage.
TEXTS_AT_ONCE = 1000


def few_texts_at_once(spark: SparkSession) -> None:
    """Set the session's limit of rows per Arrow batch to TEXTS_AT_ONCE."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    few_texts_at_once(spark)
    return quality.quality_rules(docs).filter("kept").select("doc.*")


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a known language, by a model of all labelled ones among them.

    A text in no language of the model is more surprising than its limit allows, however much one of them
    stands out. Documents without a label get the language found.
    If no document has a label, there is nothing to judge by, and all stay.
    """
    few_texts_at_once(spark)
    words = language.labelled_words(docs)
    model = language.train_on_words(words, jobs.language_vocabulary())
    if not model.languages:
        return docs
    limits = language.surprise_limits(words, model)
    found = docs.select(packed(docs), language.identify(docs, model).alias("found"))
    limit = F.coalesce(*[F.when(F.col("found.lang_pred") == x, y) for x, y in limits.items()], F.lit(None))
    lang = F.coalesce("doc.lang", "found.lang_pred").alias("lang")
    return found.filter((F.col("found.score") >= 0.5) & (F.col("found.surprise") <= limit)).select(
        *[lang if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows that repeat its id within the group stay with it; rows without an id stay too. An id that stands
    on several texts loses only those with a near-duplicate.
    """
    few_texts_at_once(spark)
    text = F.xxhash64("text")
    found = simhash.near_duplicates(docs.select("doc_id", "text", text.alias("hash")), shingle_words=4, max_bits=4, carry=["hash"])
    repeats = staged(found.filter("doc_id != component_id").select(F.col("doc_id").alias("id"), "hash").distinct(), "near-duplicates")
    return docs.join(repeats, (docs["doc_id"] == repeats["id"]) & (text == repeats["hash"]), "left_anti")


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in target proportions; one that is used in several epochs comes as often."""
    return mixing.mix(docs, jobs.mixture_levels(), jobs.MIXTURE).select("doc.*")


def token_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    few_texts_at_once(spark)
    ids = bpe.encoded(spark, F.col("text"), bpe.read_vocabulary(jobs.byte_pair_vocabulary()))
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", quality_stage),
    ("language identification", language_stage),
    ("near-duplicates", near_duplicate_stage),
    ("source mixing", mixing_stage),
    ("tokens", token_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table of a folder through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
