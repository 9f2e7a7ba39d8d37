"""Where jobs put the tables they write when the caller names no folder.

Every such table goes below the folder that ``spark.checkpoint.dir`` names or,
where that setting is missing, below the session's warehouse folder. Both are
shared by all executors of a cluster, so a lost executor loses no output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's shared work folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/wagelake-work"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
