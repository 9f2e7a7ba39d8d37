"""wagelake: payroll data engineering on Apache Spark.

Lands raw payment, employee and department data as audited bronze tables,
cleans and joins them into a keyed silver fact with monthly and yearly
totals and pay bands, and derives the gold reports a payroll team reads.
Every step is a DataFrame function built from Spark's own operators, so
Catalyst plans each report as one distributed job.
"""

from wagelake.schemas import BAND_HIGH, BAND_LOW, TEXT_LIMIT

__all__ = ["BAND_HIGH", "BAND_LOW", "TEXT_LIMIT"]
__version__ = "0.1.0"
