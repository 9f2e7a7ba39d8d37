"""Hot keys: one employee paid a third of all payments, one payment re-sent
thousands of times, and every join forced to a shuffle join. Results must
still equal the reference SQL. The skewed tables are built for the test from
the smallest tables, where one employee's monthly totals still fit the
declared decimal(10,2).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from wagelake.plans import from_tables as q


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    src = f"{data_root}/sf0.001"
    out = str(tmp_path_factory.mktemp("skewed"))
    employee = spark.read.parquet(f"{src}/employee.parquet")
    hot = (employee.dropna().agg(F.min("employee_id")).first()[0])
    salary = spark.read.parquet(f"{src}/salary.parquet")
    # A third of the payments move to one employee.
    moved = salary.withColumn(
        "employee_id",
        F.when(F.pmod(F.hash("salary_id"), F.lit(3)) == 0, F.lit(hot).cast("bigint"))
        .otherwise(F.col("employee_id")))
    # One complete payment re-sent five thousand times.
    one = moved.dropna().where(F.col("employee_id") == hot).orderBy("salary_id").limit(1)
    copies = one.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("k")
    moved.unionByName(copies).write.parquet(f"{out}/salary.parquet")
    for name in ("employee", "department", "payment_feed", "department_assignment"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture(params=["broadcast", "shuffle"])
def join_mode(spark, request):
    if request.param == "shuffle":
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_forced_shuffle_plans_no_broadcast(spark, skewed):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = q.salary_enriched(spark, skewed)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
