"""Task-side Python runs on executors that do not have this package installed."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
from wagelake.operators.names import job_title_variants
from wagelake.sources.files import read_csv, write_csv
from wagelake.schemas import SALARY
emp = spark.read.parquet({odd!r} + "/employee.parquet")
print("variants", job_title_variants(emp).count())
sal = spark.read.parquet({data!r} + "/salary.parquet")
write_csv(sal, {out!r})
print("csv", read_csv(spark, {out!r}, schema=SALARY).count(), sal.count())
"""


def test_udfs_run_without_package_on_workers(data_root):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    work = tempfile.mkdtemp(prefix="wagelake-ship-")
    script = SCRIPT.format(repo=repo, data=f"{data_root}/sf0.001", odd=f"{data_root}/odd",
                           out=f"{work}/csv")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=work, env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    lines = dict(line.split(" ", 1) for line in done.stdout.splitlines()
                 if line.startswith(("variants", "csv")))
    assert int(lines["variants"]) > 0
    got, want = lines["csv"].split()
    assert got == want
