"""Corpus jobs run where only the session, not the executors, can import this package."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path.append(sys.argv[1])        # this process only; Python workers don't inherit it
from wattgrid.llm import jobs
from wattgrid.session import build_session

spark = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4"})
assert spark.range(1).rdd.map(lambda _: __import__("importlib").util.find_spec("wattgrid") is None).first()
for job in (jobs.similar_document_classes, jobs.document_tokens, jobs.document_quality, jobs.document_toxicity,
            jobs.similar_embeddings, jobs.page_archive, jobs.documents_without_repeats, jobs.benchmark_contamination,
            jobs.source_mix, jobs.document_token_counts):
    assert job(spark, sys.argv[2]).toArrow().num_rows > 0, job
turns = jobs.table(spark, sys.argv[2], "conversations")
assert jobs.conversation_prefixes(turns, turns).count() > 0
assert jobs.embedding_negatives(jobs.table(spark, sys.argv[2], "embeddings")).count() > 0
print("all jobs ran")
"""


def test_jobs_ship_their_functions(small_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, os.path.abspath(small_dir)], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=900)
    assert done.stdout.strip().endswith("all jobs ran"), done.stderr[-3000:]
