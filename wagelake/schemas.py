"""Table schemas, keys and limits of the payroll data model."""

from pyspark.sql import types as T

# Pay band bounds: below BAND_LOW is Low, BAND_LOW to BAND_HIGH inclusive is
# Medium, above BAND_HIGH is High.
BAND_LOW = 30000
BAND_HIGH = 60000

# Declared length of the text columns of the published silver tables.
TEXT_LIMIT = 50

# Money types: one payment, and sums of payments.
AMOUNT_TYPE = T.DecimalType(10, 2)
TOTAL_TYPE = T.DecimalType(20, 2)

SALARY = T.StructType([
    T.StructField("salary_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("salary_amount", AMOUNT_TYPE),
    T.StructField("salary_date", T.DateType()),
    T.StructField("recorded_at", T.TimestampType()),
])

EMPLOYEE = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("employee_name", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("work_location", T.StringType()),
])

DEPARTMENT = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department_name", T.StringType()),
])

PAYMENT_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("salary_id", T.StringType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("department_id", T.StringType()),
    T.StructField("salary_amount", T.StringType()),
    T.StructField("salary_date", T.StringType()),
])

# Keys that identify a row; repeated keys in the raw tables are re-sent copies.
KEYS = {
    "salary": ["salary_id"],
    "employee": ["employee_id"],
    "department": ["department_id"],
    "payment_feed": ["file_name", "line_number"],
}

# Fixed source labels written into bronze tables' source_file column.
SOURCE_LABELS = {
    "salary": "salary.csv",
    "employee": "employee.csv",
    "department": "department.csv",
}

# Column order of the published silver tables.
SALARY_SILVER_COLUMNS = [
    "salary_id", "employee_name", "job_title", "department_name", "salary_amount",
    "total_monthly_salary", "yearly_salary", "salary_category", "salary_date",
    "processed_date",
]
EMPLOYEE_SILVER_COLUMNS = ["employee_name", "job_title"]
DEPARTMENT_SILVER_COLUMNS = ["department_name"]

# Column order of the keyed silver fact that the reports read.
ENRICHED_COLUMNS = [
    "salary_id", "employee_id", "employee_name", "job_title", "department_id",
    "department_name", "salary_amount", "salary_date", "year", "month",
    "total_monthly_salary", "yearly_salary", "salary_category",
]

# Declared types of the silver columns that hold text; all are varchar(50).
SILVER_TEXT_COLUMNS = {
    "employee": ["employee_name", "job_title"],
    "department": ["department_name"],
}
