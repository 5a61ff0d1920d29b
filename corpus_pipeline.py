"""From raw documents to a sharded training set: filter, deduplicate, decontaminate, mix and place.

Each stage takes the session, the documents that the stage before it kept, and the folder with the other tables
(`labels`, `benchmark`). What it returns is written out and read again before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subcycle.llm import mixing, quality, queries, sharding, simhash, templates
from subcycle.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from labels outside the held-out fold."""
    labels = queries.table(spark, sf_dir, "labels").where(~queries.held_out())
    model = quality.fit_quality(docs, labels, "doc_id", "text", "quality")
    return docs.where(model.score("text") >= 0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text", shingle_words=3, max_bits=2)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return templates.drop_contaminated(docs, "text", queries.table(spark, sf_dir, "benchmark"), "item_id", "text")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source towards its share of the training set."""
    return mixing.mix_documents(docs, "doc_id", "text", "source")


def place(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its shard."""
    return sharding.place_on_shards(docs, "doc_id", queries.SHARDS)


STAGES = [("quality", keep_good), ("near duplicates", drop_copies), ("benchmark leaks", drop_leaks), ("mixing", mix),
          ("sharding", place)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents in `sf_dir`."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
