"""Scores, runs and expected pay against plain versions, on the payroll tables and made-up rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from frames import duck

from wagelake.functions.text import normalize_value
from wagelake.operators import matching, pay_levels, workforce
from wagelake.plans import from_tables as q


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def every_cut(levels):
    """The cheapest runs, the fewest on ties, among all ways to cut ``levels``."""
    n, steps = len(levels), np.diff(levels)
    v = float(np.mean(steps ** 2)) / 2 if n > 1 else 0.0
    found = []
    for cuts in itertools.product((False, True), repeat=n - 1):
        starts = [0, *[k + 1 for k, cut in enumerate(cuts) if cut]]
        runs = [np.array(levels[a:b]) for a, b in zip(starts, [*starts[1:], n])]
        cost = sum(((r - r.mean()) ** 2).sum() for r in runs) + 3 * math.log(n) * v * len(runs)
        found.append((round(cost, 9), len(runs), starts))
    return min(found)[2]


def test_runs_of_levels_equal_the_best_of_all_cuts():
    chosen = random.Random(2)
    for _ in range(60):
        n = chosen.randint(1, 11)
        levels = [chosen.choice([10.0, 40.0]) * (k // 4 + 1) + chosen.random() for k in range(n)]
        assert pay_levels.runs_of_levels(levels) == every_cut(levels)
    assert pay_levels.runs_of_levels([5.0] * 8) == [0]
    assert pay_levels.runs_of_levels([1.0] * 30 + [9.0] * 30) == [0, 30]


def test_level_changes_cover_each_paid_month_once(spark, folder):
    kept = q._kept(spark, folder)
    months = {(r.department_id, r.year, r.month) for r in kept.select(
        "department_id", "year", "month").distinct().collect()}
    found = q.pay_level_changes(spark, folder).collect()
    covered = [key for r in found for key in months if key[0] == r.department_id and
               (r.first_month.year, r.first_month.month) <= key[1:] <= (r.last_month.year, r.last_month.month)]
    assert sorted(covered) == sorted(months) and sum(r.month_count for r in found) == len(months)


def test_flow_rank_equals_a_dense_solution(spark, folder):
    moves = duck(folder).sql(workforce.DEPARTMENT_MOVES_SQL).fetchall()
    found = {r.department_id: r for r in q.department_flow_rank(spark, folder).collect()}
    ids = sorted(found)
    n = len(ids)
    flow = np.zeros((n, n))
    for source, target, count in moves:
        flow[ids.index(target), ids.index(source)] += count
    out = flow.sum(0)
    share = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))
    np.testing.assert_allclose([found[d].score for d in ids], want, rtol=1e-9)
    assert [found[d].moves_in for d in ids] == flow.sum(1).tolist()
    assert [found[d].moves_out for d in ids] == out.tolist()


def test_expected_pay_equals_least_squares_over_all_payments(spark, folder):
    kept = q._kept(spark, folder).where("salary_amount > 0").toPandas()
    kinds = [kept["job_title"].map(lambda t: normalize_value(t, True)), kept["department_id"], kept["year"]]
    columns = [k == v for k in kinds for v in k.unique()]
    design = np.stack(columns, 1).astype(float)
    logs = np.log(kept["salary_amount"].astype(float))
    want = np.exp(design @ np.linalg.lstsq(design, logs, rcond=None)[0])
    found = q.explained_pay(spark, folder).toPandas().set_index("salary_id").loc[kept["salary_id"]]
    np.testing.assert_allclose(found["expected_amount"], want, rtol=1e-7)
    ratio = kept["salary_amount"].astype(float).to_numpy() / want
    assert (found["out_of_line"].to_numpy() == ((ratio > 4) | (ratio < 0.25))).all()
    assert len(found) == len(kept)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_close_pairs_equal_all_pairs(spark, edits):
    chosen = random.Random(edits)
    names = sorted({"".join(chosen.choices("abé", k=chosen.randint(0, 7))) for _ in range(150)})
    rows = spark.createDataFrame([(n,) for n in [*names, None]], "name string")
    rows.createOrReplaceTempView("made_up_names")
    want = spark.sql(f"""SELECT a.name AS a, b.name AS b, levenshtein(a.name, b.name) AS edits
        FROM made_up_names AS a JOIN made_up_names AS b ON a.name < b.name
        WHERE levenshtein(a.name, b.name) <= {edits}""")
    found = matching.close_pairs(rows, "name", edits)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))


def test_misspelt_employees_equal_all_pairs(spark, folder):
    holders = {}
    for employee, name in duck(folder).sql("SELECT employee_id, employee_name FROM employee").fetchall():
        if name is not None:
            holders.setdefault(normalize_value(name, True), set()).add(employee)
    names = sorted(holders)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    counts = {n: Counter(n) for n in names}
    # Each edit changes the letters' counts by two at most.
    near = [(a, b) for a, b in itertools.combinations(names, 2) if abs(len(a) - len(b)) <= 2
            and (counts[a] - counts[b]).total() <= 2]
    want = [(a, b, n, sorted(holders[a]), sorted(holders[b])) for a, b in near if (n := edits(a, b)) <= 2]
    found = q.misspelt_employees(spark, folder)
    assert sorted(map(tuple, found.collect())) == want and want


def test_survival_of_a_worked_example(spark):
    # Made-up staff of one title, paid from month 1 on; month 5 is the last of all.
    last = {1: 1, 2: 2, 3: 2, 4: 5, 5: 3, 6: 5}
    rows = [(e, "Clerk", 2024, m) for e, end in last.items() for m in range(1, end + 1)]
    kept = spark.createDataFrame(rows, "employee_id long, job_title string, year int, month int")
    found = workforce.tenure_survival(kept).orderBy("tenure_months").collect()
    assert [(r.tenure_months, r.at_risk, r.left_count) for r in found] == [(1, 6, 1), (2, 5, 2), (3, 3, 1)]
    np.testing.assert_allclose([r.survival_share for r in found], [5 / 6, 0.5, 1 / 3])
