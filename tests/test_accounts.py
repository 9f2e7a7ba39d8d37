"""The ledger only grows, closed months stay closed, and withdrawn files leave no trace."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from wagelake.operators.accounting import department_cost_allocation, late_payment_accrual
from wagelake.plans.accounts import AccountsDisagree, post_payments
from wagelake.schemas import SALARY
from wagelake.sources.files import read_layer

CONFORMED = ("file_name string, line_number int, received_at timestamp, salary_id bigint, "
             "employee_id bigint, department_id bigint, salary_amount decimal(10,2), "
             "salary_date date")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _payment(amount, recorded, day=dt.date(2024, 1, 31), department=7):
    return (1, 5, department, Decimal(amount), day, recorded)


def _correction(file, received, amount, department=7):
    return (file, 2, received, 1, 5, department, Decimal(amount), dt.date(2024, 1, 31))


def test_correction_after_closing_is_booked_in_the_open_month(spark, scratch):
    # Made-up payment, corrected on the last open day of January's accounts and once later.
    salary = spark.createDataFrame([_payment("100.00", dt.datetime(2024, 1, 31, 12))], SALARY)
    feed = [_correction("a", dt.datetime(2024, 2, 5, 23), "110.00"),
            _correction("b", dt.datetime(2024, 2, 6, 0), "120.00")]
    first = _rows(post_payments(spark, salary, spark.createDataFrame(feed[:1], CONFORMED),
                                f"{scratch}/ledger"))
    both = post_payments(spark, salary, spark.createDataFrame(feed, CONFORMED),
                         f"{scratch}/ledger")
    assert set(first) < set(_rows(both))
    booked = {(r.version, r.entry): (r.booking_month.month, str(r.amount)) for r in both.collect()}
    assert booked == {(1, "posting"): (1, "100.00"), (2, "reversal"): (1, "-100.00"),
                      (2, "posting"): (1, "110.00"), (3, "reversal"): (2, "-110.00"),
                      (3, "posting"): (2, "120.00")}


def test_posted_entries_never_change(spark, scratch):
    salary = spark.createDataFrame([_payment("100.00", dt.datetime(2024, 1, 31))], SALARY)
    late = [_correction("b", dt.datetime(2024, 3, 1), "120.00")]
    before = _rows(post_payments(spark, salary, spark.createDataFrame(late, CONFORMED),
                                 f"{scratch}/ledger"))
    # A made-up file that claims to have come before one that is already posted.
    older = late + [_correction("a", dt.datetime(2024, 2, 1), "110.00")]
    with pytest.raises(AccountsDisagree):
        post_payments(spark, salary, spark.createDataFrame(older, CONFORMED), f"{scratch}/ledger")
    assert _rows(read_layer(spark, f"{scratch}/ledger")) == before


def test_shares_of_a_month_add_up(spark):
    kept = spark.createDataFrame(
        [(1, 2024, 2, 10, Decimal("100.00")), (2, 2024, 2, 10, Decimal("-0.01"))],
        "employee_id bigint, year int, month int, department_id bigint, salary_amount decimal(10,2)")
    days = [dt.date(2024, 2, d) for d in (1, 11, 21)]
    assignment = spark.createDataFrame(
        [(1, 20 + i, day, None) for i, day in enumerate(days)],
        "employee_id bigint, department_id bigint, valid_from date, valid_to date")
    rows = [(r.employee_id, r.department_id, r.assigned_days, str(r.allocated_amount))
            for r in department_cost_allocation(kept, assignment).collect()]
    # A cent is left over by rounding and goes to the first of those with the most days.
    assert sorted(rows) == [(1, 10, 0, "0.00"), (1, 20, 10, "34.49"), (1, 21, 10, "34.48"),
                            (1, 22, 9, "31.03"), (2, 10, 0, "-0.01")]


def test_growth_of_earlier_months_is_expected_again(spark):
    # Made-up months: half of the pay comes one month late, the last month's is still open.
    rows = []
    for i, month in enumerate((9, 10, 11, 12)):
        for late in (0, 1):
            recorded = dt.datetime(2024 + (month + late > 12), (month + late - 1) % 12 + 1, 28)
            rows.append((2 * i + late, 1, 1, Decimal("50.00"), dt.date(2024, month, 25), recorded))
    found = late_payment_accrual(spark.createDataFrame(rows, SALARY)).orderBy("pay_month").collect()
    assert [float(r.known_total) for r in found] == [100, 100, 100, 50]
    assert [r.expected_total for r in found] == pytest.approx([100, 100, 100, 100])
    assert [float(r.actual_total) for r in found] == [100] * 4
