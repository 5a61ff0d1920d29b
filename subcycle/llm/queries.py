"""The operators of this package, applied to the tables `documents`, `labels`, `benchmark` and `pages`.

Each function takes the session and the folder that holds the tables, and returns one row per document or page
unless it says otherwise.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_dir
from . import alignment, mixing, quality, sharding, simhash, spans, templates, toxicity, urls, warc

# Which sites may be used: host and path prefix, the longest fitting rule decides.
SITE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]
SHARDS = [f"shard-{i:03d}" for i in range(128)]
FOLDS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by the CRC-32 of the id's digits. Their labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list what the archives then hold."""
    pages = warc.mark_revisits(table(spark, folder, "pages"), "page_id", "html")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    records = pages.select(name("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"),
                           F.when(F.col("refers_to").isNotNull(), name("refers_to")).alias("refers_to"))
    index = warc.write_archives(records, output_dir(spark, "archives"), f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return warc.read_archives(index).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                            "record_type", page("refers_to").alias("refers_to"), "bundle", "frame", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, and whether it is kept."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out())
    model = quality.fit_quality(docs, labels, "doc_id", "text", "quality")
    return docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the group of near duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), "doc_id", "text", 3, 2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it holds, as it is or with other numbers, names and units."""
    return templates.find_benchmark_items(table(spark, folder, "documents"), "doc_id", "text",
                                          table(spark, folder, "benchmark"), "item_id", "text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic."""
    labels = table(spark, folder, "labels").where(~held_out())
    scores = toxicity.score_toxicity(table(spark, folder, "documents"), labels, "doc_id", "text", "toxic")
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, with the sources weighted 1, 2, 3 in turn."""
    return mixing.documents_taken(table(spark, folder, "documents"), "doc_id", "text", "source")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the site rules and the pages that it is an alias of."""
    pages = table(spark, folder, "pages")
    rules = spark.createDataFrame(SITE_RULES, urls.RULES)
    judged = urls.judge_urls(pages.select("page_id", "url"), "url", rules, urls.page_links(pages, "url", "html"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 13 words that an earlier document holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return spans.remove_repeated_spans(docs, "doc_id", "text", 13) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, each with the shard of the training set on which it is placed."""
    return sharding.place_on_shards(table(spark, folder, "documents"), "doc_id", SHARDS)


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut each document, and how usual the links between their tokens are.

    `tokenizers` is the folder with their files, by default the one that the environment names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(table(spark, folder, "documents"), "doc_id", "text", os.path.join(tokenizers, "byte_bpe_50k.json"),
                                      os.path.join(tokenizers, "piece_bpe_32k.model"))
