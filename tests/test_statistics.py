"""Statistics checked against brute-force computations on the collected rows."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pandas as pd
import pytest

from wagelake.operators import enrich, names, reports
from wagelake.sources.tables import load_payroll


@pytest.fixture(scope="module")
def kept(spark, data_root):
    t = load_payroll(spark, f"{data_root}/odd")
    return enrich.kept_payments(t.salary, t.employee, t.department).cache()


@pytest.fixture(scope="module")
def kept_pd(kept):
    pdf = kept.toPandas()
    pdf["amount"] = pdf["salary_amount"].astype(float)
    return pdf


def test_salary_share_sums_to_one(kept):
    shares = [r.salary_share for r in reports.department_salary_share(kept).collect()]
    assert math.isclose(sum(shares), 1.0, rel_tol=1e-9)


def _norm(s, collapse):
    s = " ".join(s.split()) if collapse else s.strip()
    return unicodedata.normalize("NFC", s).lower()


def test_name_conflicts_and_title_variants_brute_force(spark, data_root):
    t = load_payroll(spark, f"{data_root}/odd")
    dep = t.department.toPandas().dropna(subset=["department_name"])
    dep["k"] = dep.department_name.map(lambda s: _norm(s, False))
    want = {k: (sorted(g.department_id.unique().tolist()), sorted(g.department_name.unique()))
            for k, g in dep.groupby("k") if g.department_id.nunique() >= 2}
    got = {r.normalized_name: (list(r.department_ids), list(r.names))
           for r in names.department_name_conflicts(t.department).collect()}
    assert got == want
    emp = t.employee.toPandas().dropna(subset=["job_title"]).drop_duplicates()
    emp["k"] = emp.job_title.map(lambda s: _norm(s, True))
    want = {k: (g.job_title.nunique(), sorted(g.job_title.unique()), g.employee_id.nunique())
            for k, g in emp.groupby("k") if g.job_title.nunique() >= 2}
    got = {r.normalized_title: (r.variant_count, list(r.variants), r.employee_count)
           for r in names.job_title_variants(t.employee).collect()}
    assert got == want
