"""One function per corpus job over a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.llm import (
    byte_bpe, hard_negatives, language, licences, merkle, mixing, neighbours, ngram_scores, overlap, quality, sharding, token_counts, toxicity,
)
from catalog_analytics.session import work_dir
from catalog_analytics.sources.tables import read_table

SHARDS = tuple(f"shard-{k:03d}" for k in range(256))
TOKEN_LIMIT = 1024
SOURCE_WEIGHTS = (3, 1, 2)  # given to the sources in order, again and again
MIX_SHARE = 1.5  # of all words
MIX_PASSES = 2  # most often that a mix repeats a text


def _fold(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def toxicity_of(docs: DataFrame, labels: DataFrame) -> Column:
    """The toxicity of the texts in ``docs``. One label in five is set aside to measure the scores."""
    letters = toxicity.learn_letters(docs)
    words = toxicity.learn_words(docs, labels.filter(_fold("doc_id", 5) != 0), letters)
    return toxicity.score(F.col("text"), letters, words)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    score = toxicity_of(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of all documents that are licence notices, and whose."""
    return licences.scan(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digests of each document's token ids and of the bytes they decode to."""

    def digests(encoder: byte_bpe.Encoder, text: str | None) -> tuple[int, str, str]:
        ids = encoder.encode(text)
        written = str(ids.tolist())[1:-1].replace(",", "")
        return len(ids), sha256(written.encode()).hexdigest(), sha256(encoder.decode(ids)).hexdigest()

    return byte_bpe.map_texts(
        read_table(spark, tables_dir, "documents"), digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training shard of each document."""
    return sharding.place(read_table(spark, tables_dir, "documents").select("doc_id"), "doc_id", SHARDS).select("row.doc_id", "slot", "shard")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = language.learn(docs.filter(_fold("doc_id", 4) != 2))
    found = docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), language.identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return overlap.similar_texts(read_table(spark, tables_dir, "documents"), n=4, threshold=overlap.Threshold(85, 100))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document and whether it passes the quality rules."""
    judged = quality.judge(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "failed",
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, and whether that exceeds a training sequence."""
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), token_counts.count_tokens(F.col("text")).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Wanted words by source: weighted shares of 150% of all words, none above twice the source."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: SOURCE_WEIGHTS[k % len(SOURCE_WEIGHTS)] for k, name in enumerate(names)}
    return mixing.capped_targets(sizes, weights, MIX_SHARE * sum(sizes.values()), MIX_PASSES)


def text_words(text: str = "text") -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def sized_documents(docs: DataFrame, name: str = "mix") -> DataFrame:
    """A stored table of what mixing needs to know: ``key, source, sources, size``."""
    path = work_dir(docs.sparkSession, name)
    sized = docs.select(F.col("doc_id").alias("key"), "source", F.array("source").alias("sources"), text_words().alias("size"))
    sized.write.parquet(path)
    return docs.sparkSession.read.schema(sized.schema).parquet(path)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    sized = sized_documents(read_table(spark, tables_dir, "documents"))
    mix = mixing.plan_mix(sized, source_targets, passes=MIX_PASSES)
    rows = [(name, size, mix.targets[name]) for name, size in mix.sizes.items()]
    sources = F.broadcast(spark.createDataFrame(rows, "source string, source_size long, target double"))
    taken = mixing.take(sized, mix).select(F.col("row.key").alias("doc_id"), "row.source", "row.size", "copies")
    joined = taken.join(sources, taken.source.eqNullSafe(sources.source), "left")
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a Merkle manifest by language, and a trial of it: one document in seven has a wrong length."""
    docs = read_table(spark, tables_dir, "documents")
    wrong = F.when(_fold("doc_id", 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaf = lambda n_chars: merkle.leaf_digest("doc_id", "source", "lang", n_chars, "text")
    proofs = merkle.manifest(docs.select("doc_id", "lang", leaf("n_chars").alias("leaf"), leaf(wrong).alias("shown")), "leaf", "lang", ["doc_id"])
    proof = F.sha2(F.array_join(F.transform("steps", lambda step: step["digest"]), ""), 256)
    found = proofs.select(
        "row.doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), merkle.folded(F.col("row.shown"), F.col("steps")).alias("folded_root")
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, where one label in seven is wrong."""
    vectors = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", label), anchors=F.col("vec_id") % 100 == 0)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of each document under a model of word pairs, learned from nine tenths of them."""
    held_out = F.coalesce(_fold("doc_id", 10) == 0, F.lit(False))
    scored = ngram_scores.score(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
