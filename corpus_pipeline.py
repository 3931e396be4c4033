"""From raw documents to token ids for language-model training, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
:func:`run` writes as Parquet and reads again as the next stage's documents. All
stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.llm import byte_bpe, mixing, overlap, quality
from catalog_analytics.llm.queries import MIX_PASSES, sized_documents, source_targets, text_words, toxicity_of
from catalog_analytics.session import work_dir
from catalog_analytics.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. The words are learned from the table ``labels``."""
    return docs.filter(toxicity_of(docs, read_table(spark, tables_dir, "labels")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group of documents that share 80% of their five-word shingles."""
    return overlap.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document may be left out or appear twice."""
    mix = mixing.plan_mix(sized_documents(docs), source_targets, passes=MIX_PASSES)
    described = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").alias("key"), F.array("source").alias("sources"), text_words().alias("size")
    )
    taken = mixing.take(described, mix)
    return taken.select(F.explode(F.array_repeat("row.doc", F.col("copies").cast("int"))).alias("doc")).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""

    def ids(encoder: byte_bpe.Encoder, text: str | None) -> tuple[object, int, bool]:
        found = encoder.encode(text)
        return found, len(found), encoder.decode(found) == (text or "").encode()

    return byte_bpe.map_texts(docs, ids, "token_ids array<int>, n_tokens int, intact boolean", keep=["doc_id", "source"])


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
