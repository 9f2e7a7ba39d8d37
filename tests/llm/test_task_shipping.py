"""Corpus tasks run on executors that do not have this package installed."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
from wagelake.llm import queries
print("tokens", queries.token_digests(spark, {data!r}).count())
print("languages", queries.document_languages(spark, {data!r}).count())
"""


def test_encoding_and_languages_without_the_package_on_workers(data_root, scratch):
    repo = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=repo, data=f"{data_root}/sf0.001")],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
    assert "tokens 200" in done.stdout and "languages 200" in done.stdout
