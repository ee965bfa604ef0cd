"""One job per corpus operator, taking the folder that holds one <table>.parquet per table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import bpe, divergence, exact, interactions, language, mixing, quality, sharding, simhash, topk, warc
from tillcast.session import fresh_path

#: Sources that are web crawls; all others are curated collections.
CRAWLS = ("src0",)
#: Weights among siblings: domains, then languages and sources below them. What is not named weighs 1.
MIXTURE = {
    ("crawl",): 0.4, ("curated",): 0.6,
    **{(domain, lang): weight for domain in ("crawl", "curated")
       for lang, weight in {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, "unknown": 0.02}.items()},
}
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def language_vocabulary() -> str:
    """The public piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_pair_vocabulary() -> str:
    """The public byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.quality_rules(_table(spark, root, "documents"), carry=["doc_id"])
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.filter(~held_out), language_vocabulary())
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    vocabulary = bpe.read_vocabulary(byte_pair_vocabulary())
    docs = _table(spark, root, "documents").select("doc_id", bpe.encoded(spark, F.col("text"), vocabulary).alias("ids"))
    back = docs.withColumn("text", bpe.decoded(spark, F.col("ids"), vocabulary))
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def mixture_levels() -> list[Column]:
    """A document's domain, language and source."""
    return [F.when(F.col("source").isin(*CRAWLS), "crawl").otherwise("curated"), F.col("lang"), F.col("source")]


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the target mixture, one row per use of a document."""
    mixed = mixing.mix(_table(spark, root, "documents"), mixture_levels(), MIXTURE,
                       carry=["doc_id", "lang", "source", "n_chars"])
    return mixed.select("doc.*", "epoch")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document, whole, with the shard it belongs to."""
    placed = sharding.sharded(_table(spark, root, "documents"), F.col("doc_id"), SHARDS)
    return placed.select("doc.*", "shard")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = _table(spark, root, "embeddings").filter(finite).select(F.col("vec_id").alias("id"), steps.alias("vec"))
    found = topk.top_products(vectors, F.col("id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives on the shared storage and list the records read back."""
    path = fresh_path(spark, "warc")
    warc.write_archives(_table(spark, root, "pages"), path, date="2024-01-01T00:00:00Z")
    page = lambda name: F.regexp_extract(name, r"^page:(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"), "error")


def divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the vocabularies of each language's sources lie apart, and each source's marked terms."""
    return divergence.source_divergences(_table(spark, root, "documents"))


def interaction_report(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters keep and remove at each step of each order, per source."""
    docs = interactions.document_stream(spark, f"{root}/documents.parquet")
    return interactions.filter_interactions(docs, _table(spark, root, "labels"))


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all with its text."""
    return exact.exact_duplicates(_table(spark, root, "documents"))
