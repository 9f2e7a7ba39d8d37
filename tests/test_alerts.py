"""Alerts for missing pay: each once, however the stream is cut and restarted."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wagelake.schemas import EMPLOYEE, SALARY
from wagelake.sources.files import read_layer
from wagelake.streaming.alerts import missing_payment_alerts

UTC = dt.timezone.utc


def made_up_payments() -> list[tuple]:
    """Payments of six employees with gaps, late records, repeats and incomplete rows."""
    chosen, rows = random.Random(8), []
    for employee in (1, 2, 3, 4, 5, 99, None):
        day = dt.date(2024, 1, 5)
        while day < dt.date(2024, 12, 1):
            day += dt.timedelta(chosen.choice([7, 30, 31, 44, 45, 46, 80]))
            late = dt.timedelta(chosen.choice([0, 1, 3, 40, 46, 90]), chosen.randrange(86_400))
            recorded = dt.datetime.combine(day, dt.time(), UTC) + late
            row = (len(rows), employee, 1, None, None if chosen.random() < 0.1 else day, recorded)
            rows += [row] * chosen.choice([1, 1, 2])
    # Recorded exactly when the alert for the pay date before is due, and just before it.
    for employee, seconds in ((6, 0), (7, 1)):
        due = dt.datetime(2024, 3, 16, tzinfo=UTC)
        rows += [(1000 + employee, employee, 1, None, dt.date(2024, 1, 31), due - dt.timedelta(40)),
                 (2000 + employee, employee, 1, None, dt.date(2024, 3, 1), due - dt.timedelta(seconds=seconds))]
    return sorted(rows, key=lambda r: r[5])


def expected(rows: list[tuple], known: set[int]) -> list[tuple]:
    clock, first = max(r[5] for r in rows), {}
    for _, employee, _, _, day, recorded in rows:
        if employee in known and day:
            first[employee, day] = min(recorded, first.get((employee, day), recorded))
    found = []
    for (employee, day), recorded in first.items():
        at = dt.datetime.combine(day + dt.timedelta(45), dt.time(), UTC)
        later = any(e == employee and d > day and r < at for (e, d), r in first.items())
        if recorded < at <= clock and not later:
            found.append((employee, day, at))
    return sorted(found)


@pytest.mark.parametrize("rounds", [1, 3])
def test_alerts_do_not_depend_on_batches_and_restarts(spark, scratch, rounds):
    rows, known = made_up_payments(), {1, 2, 3, 4, 5, 6, 7}
    employee = spark.createDataFrame([(e, None, None, None) for e in [*known, 1, None]], EMPLOYEE)
    size = -(-len(rows) // rounds)
    for k in range(rounds):
        part = spark.createDataFrame(rows[k * size:(k + 1) * size], SALARY)
        part.write.mode("append").parquet(f"{scratch}/landing")
        missing_payment_alerts(spark, f"{scratch}/landing", employee, f"{scratch}/alerts", f"{scratch}/progress")
    found = read_layer(spark, f"{scratch}/alerts").collect()
    got = sorted((r.employee_id, r.last_pay_date, r.alert_at.astimezone(UTC)) for r in found)
    assert got == expected(rows, known) and len(got) > 10


def test_payment_that_lands_late_prevents_an_alert_not_yet_due(spark, scratch):
    """Both employees are paid again in time; one of these records lands after newer ones."""
    def paid(payment, employee, day):
        at = dt.datetime.combine(day, dt.time(8), UTC)
        return (payment, employee, 1, None, day, at)

    employee = spark.createDataFrame([(1, None, None, None), (2, None, None, None)], EMPLOYEE)
    rounds = [[paid(1, 1, dt.date(2024, 1, 1)), paid(2, 2, dt.date(2024, 1, 1)), paid(3, 2, dt.date(2024, 2, 10))],
              [paid(4, 1, dt.date(2024, 2, 5)), paid(5, 99, dt.date(2024, 3, 1))]]
    for rows in rounds:
        spark.createDataFrame(rows, SALARY).write.mode("append").parquet(f"{scratch}/landing")
        missing_payment_alerts(spark, f"{scratch}/landing", employee, f"{scratch}/alerts", f"{scratch}/progress")
    assert read_layer(spark, f"{scratch}/alerts").count() == 0
