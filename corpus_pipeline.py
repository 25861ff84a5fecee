"""From raw documents to token files, in stages that each write a table.

``run`` applies :data:`STAGES` in order. A stage gets the session, the
documents that the stage before it kept, and the folder of the source tables;
all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattgrid.llm.batches import stored
from wattgrid.llm.decontaminate import benchmark_hits
from wattgrid.llm.jobs import END_ID, known_labels, table, tokenizer_json
from wattgrid.llm.mixing import mixed
from wattgrid.llm.ngram_join import similar_documents
from wattgrid.llm.token_files import token_digests
from wattgrid.llm.toxicity import fit_toxicity, without_toxic
from wattgrid.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity grammar rejects."""
    return without_toxic(docs, fit_toxicity(docs, known_labels(spark, folder, "toxic")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies (5-word shingles, 80%)."""
    classes = similar_documents(docs, size=5, percent=80)
    return docs.join(classes.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold 10 words or more of a benchmark item in a row."""
    hits = benchmark_hits(docs, table(spark, folder, "benchmark"), window=10)
    return docs.join(hits.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that sources reach their weights."""
    return mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids of what is left, and return each document's place in the files."""
    return token_digests(docs, new_work_dir(spark, "tokens"), tokenizer_json(spark), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
