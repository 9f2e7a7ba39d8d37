"""What pay is to be expected, and when it moved to a new level."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.operators.names import with_normal_form

#: A payment is out of line if it is so many times what is expected, or so many times less.
MAX_RATIO = 4.0
#: What a further run costs, in units of the logarithm of the number of levels.
RUN_PENALTY = 3.0


def runs_of_levels(levels: list[float]) -> list[int]:
    """The first place of each run when ``levels`` are cut into runs at the lowest cost.

    The cost is the squared distance of all levels from their run's mean, and for
    each run RUN_PENALTY * ln(n) times half the mean squared step between neighbours.
    Ties go to fewer runs. Each level is in turn taken as the end of a last run,
    whose best start follows from the best cuts of what is before it.
    """
    import numpy as np

    x = np.asarray(levels, float)
    n = len(x)
    noise = np.mean(np.square(np.diff(x))) / 2 if n > 1 else 0.0
    penalty = RUN_PENALTY * np.log(n) * noise
    centred = x - x.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred * centred)])
    best: list[tuple[float, int]] = [(0.0, 0)]
    starts = [0]
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - np.square(sums[end] - sums[:end]) / (end - start)
        cost = np.array([b[0] for b in best]) + np.maximum(spread, 0) + penalty
        runs = np.array([b[1] for b in best]) + 1
        # Sums of the same squares in another order differ in the last digits only.
        near = np.flatnonzero(cost <= cost.min() + 1e-12 * (1 + squares[end]))
        chosen = near[np.argmin(runs[near])]
        best.append((float(cost[chosen]), int(runs[chosen])))
        starts.append(int(chosen))
    found, end = [], n
    while end:
        end = starts[end]
        found.append(end)
    return found[::-1]


def pay_level_changes(kept: DataFrame) -> DataFrame:
    """Each department's runs of months with about the same pay per head.

    Payments are first brought down to one level per department and month, of
    which a task gets those of one department.
    """
    month = F.trunc("salary_date", "month")
    levels = kept.groupBy("department_id", month.alias("month")).agg(
        (F.sum("salary_amount").cast("double") / F.count_distinct("employee_id")).alias("level"))

    def cut(table):
        import pandas as pd

        table = table.sort_values("month", ignore_index=True)
        first = runs_of_levels(table["level"].tolist())
        return pd.DataFrame([{
            "department_id": table["department_id"][a], "first_month": table["month"][a],
            "last_month": table["month"][b - 1], "month_count": b - a,
            "mean_level": table["level"][a:b].mean()} for a, b in zip(first, [*first[1:], len(table)])])

    return levels.groupBy("department_id").applyInPandas(
        cut, "department_id bigint, first_month date, last_month date, month_count int, "
             "mean_level double")


def _effects(cells) -> dict[tuple[str, str], float]:
    """Least squares of the cells' mean logarithms on one effect per value of each kind."""
    import numpy as np

    names = sorted({(kind, value) for kind in KINDS for value in cells[kind]})
    place = {name: k for k, name in enumerate(names)}
    columns = [np.array([place[kind, value] for value in cells[kind]], int) for kind in KINDS]
    n, total = cells["n"].to_numpy(float), cells["total"].to_numpy(float)
    products, right = np.zeros((len(names), len(names))), np.zeros(len(names))
    for a in columns:
        np.add.at(right, a, total)
        for b in columns:
            np.add.at(products, (a, b), n)
    # Effects are not unique; this picks the shortest solution, and all give the same fit.
    return dict(zip(names, np.linalg.lstsq(products, right, rcond=1e-12)[0].tolist()))


KINDS = ("title", "department", "year_paid")


def explained_pay(kept: DataFrame, max_ratio: float = MAX_RATIO) -> DataFrame:
    """Each positive payment beside what job title, department and year let expect.

    The logarithm of the amount is the sum of one effect for each of them, fitted by
    least squares over all payments. Payments enter as counts and sums per
    combination of the three, computed in one aggregate; the fit then takes place
    on these few rows in a task of its own.
    """
    paid = with_normal_form(kept.where("salary_amount > 0"), "job_title", "title", True).select(
        "salary_id", "salary_amount", "title", F.col("department_id").cast("string").alias("department"),
        F.col("year").cast("string").alias("year_paid"))
    cells = paid.groupBy(*KINDS).agg(
        F.count("*").alias("n"), F.sum(F.log(F.col("salary_amount").cast("double"))).alias("total"))

    def fit(table):
        effects = _effects(table)
        table["expected_log"] = sum(table[kind].map(lambda v, k=kind: effects[k, v]) for kind in KINDS)
        return table[[*KINDS, "expected_log"]]

    expected = cells.groupBy().applyInPandas(
        fit, "title string, department string, year_paid string, expected_log double")
    ratio = F.col("salary_amount").cast("double") / F.exp("expected_log")
    return paid.join(expected, list(KINDS)).select(
        "salary_id", "salary_amount", F.exp("expected_log").alias("expected_amount"),
        ratio.alias("pay_ratio"),
        ((ratio > max_ratio) | (ratio < 1 / max_ratio)).alias("out_of_line"))


# Executors need only pyspark, pandas and numpy, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
