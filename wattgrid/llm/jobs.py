"""The corpus operators over a folder of tables, one ready-to-run job each.

Every job takes a session and a folder with one Parquet file or folder per
table: ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.decontaminate import benchmark_hits
from wattgrid.llm.lattice import similar_vectors
from wattgrid.llm.mixing import with_copies
from wattgrid.llm.negatives import hard_negatives
from wattgrid.llm.ngram_join import similar_documents
from wattgrid.llm.prefix_trie import end_digests, prefix_trie
from wattgrid.llm.quality import fit_quality, quality_scores
from wattgrid.llm.repeats import without_repeats
from wattgrid.llm.token_counts import token_counts
from wattgrid.llm.token_files import token_digests
from wattgrid.llm.toxicity import fit_toxicity, toxicity_scores
from wattgrid.llm.warc import archived_pages
from wattgrid.session import new_work_dir

END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_json(spark: SparkSession, path: str | None = None) -> str:
    """The content of a tokenizer file, by default the byte-level one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def known_labels(spark: SparkSession, folder: str, name: str, held_out: Column | None = None) -> DataFrame:
    """The 0/1 labels in column ``name``, without those of held-out documents."""
    labels = table(spark, folder, "labels").select("doc_id", F.col(name).alias("label"))
    return labels if held_out is None else labels.where(~held_out)


def _fold(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose 4-word shingles overlap by at least 85%."""
    return similar_documents(table(spark, folder, "documents"), size=4, percent=85)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, and read back their places and checksums."""
    return token_digests(table(spark, folder, "documents"), new_work_dir(spark, "tokens"), tokenizer_json(spark), END_ID)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs, held_out = table(spark, folder, "documents"), _fold(3, 1)
    return _judged(quality_scores(docs, fit_quality(docs, known_labels(spark, folder, "quality", held_out))), held_out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, held_out = table(spark, folder, "documents"), _fold(5, 0)
    return _judged(toxicity_scores(docs, fit_toxicity(docs, known_labels(spark, folder, "toxic", held_out))), held_out)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.9 or more."""
    return similar_vectors(table(spark, folder, "embeddings"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, and read the archive back."""
    return archived_pages(table(spark, folder, "pages"), new_work_dir(spark, "archive"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when passages of 35 words or more that repeat are removed."""
    kept = without_repeats(table(spark, folder, "documents"), size=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of 10 words in every document."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return with_copies(table(spark, folder, "documents")).withColumn("taken", F.col("size") * F.col("copies"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a window of 512 tokens."""
    counts = token_counts(table(spark, folder, "documents"), tokenizer_json(spark))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def embedding_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth of ``vectors``."""
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def conversation_prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The nodes of the prefix trie of ``turns``, each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, ids)
    return nodes.join(end_digests(ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
