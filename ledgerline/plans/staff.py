"""Staff jobs: derived user names and access codes, id-range checks and service years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import to_datetime, whole_years
from ledgerline.functions.names import FOLD_STATUS_FROM, FOLD_STATUS_TO, fold, name_fixed
from ledgerline.operators.filters import stepped_id_filter
from ledgerline.operators.gates import expected_ids, missing_keys
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.sources import sinks
from ledgerline.sources.tables import Tables

ACCOUNT_AS_OF = "2026-01-15 10:00"
ID_LO, ID_HI, ID_STEP = 100, 320, 10
ACCOUNT_COLUMNS = ["emp_id", "run", "run_check", "employee_name", "user_name", "user_code"]


def _from_end(text: Column, k: int) -> Column:
    """The k-th character from the end, or nothing when the text is shorter."""
    return F.when(F.length(text) >= k, F.substring(text, -k, 1)).otherwise(F.lit(""))


# Surname letters by folded marital status, first match.
def surname_letters(last_name: Column, status_name: Column) -> Column:
    s = fold(status_name, FOLD_STATUS_FROM, FOLD_STATUS_TO)
    first_two = F.substring(last_name, 1, 2)

    def has(word: str) -> Column:
        return F.contains(s, F.lit(word))

    letters = (F.when(has("CASAD") | (has("ACUERDO") & has("UNION")), first_two)
                .when(has("DIVOR") | has("SOLTER"),
                      F.concat(F.substring(last_name, 1, 1), _from_end(last_name, 1)))
                .when(has("VIUD"), F.concat(_from_end(last_name, 3), _from_end(last_name, 2)))
                .when(has("SEPAR"), F.concat(_from_end(last_name, 2), _from_end(last_name, 1)))
                .otherwise(first_two))
    return F.lower(letters)


def service_years(hired_on: str, as_of) -> Column:
    return whole_years(hired_on, as_of, at_least=0)


def account_rows(employees: DataFrame, statuses: DataFrame, as_of=ACCOUNT_AS_OF) -> DataFrame:
    """User name and code for every employee with a marital status row (no id check)."""
    st = statuses.select("marital_status_id", F.col("name").alias("status_name"))
    rows = employees.join(bounded_broadcast(st, 100_000), "marital_status_id")
    years = service_years("hired_on", as_of)
    user_name = F.concat(
        F.lower(F.substring("status_name", 1, 1)),
        F.substring(F.upper(F.col("first_name")), 1, 3),
        F.length("first_name").cast("string"),
        F.lit("*"),
        (F.col("base_salary") % 10).cast("string"),
        F.col("run_check"),
        years.cast("string"),
        F.when(years < 10, F.lit("X")).otherwise(F.lit("")))
    user_code = F.concat(
        F.substring(F.col("run").cast("string"), 3, 1),
        (F.year("born_on") + 2).cast("string"),
        F.lpad(((F.col("base_salary") - 1) % 1000).cast("string"), 3, "0"),
        surname_letters(F.col("last_name"), F.col("status_name")),
        F.col("emp_id").cast("string"),
        F.lit(f"{to_datetime(as_of):%m%Y}"))
    return rows.select("emp_id", "run", "run_check",
                       name_fixed("first_name", "middle_name", "last_name", "mother_last_name")
                       .alias("employee_name"),
                       user_name.alias("user_name"), user_code.alias("user_code"))


def account_codes(spark: SparkSession, employees: DataFrame, statuses: DataFrame,
                  as_of=ACCOUNT_AS_OF, lo: int = ID_LO, hi: int = ID_HI, step: int = ID_STEP) -> DataFrame:
    """Accounts for ids ``lo, lo+step, ..., hi``; empty when any of those ids is incomplete.

    The completeness check is run before the rows are returned (a count over
    the expected id range, which is as small as the range itself).
    """
    in_range = stepped_id_filter(employees, "emp_id", lo, hi, step)
    rows = account_rows(in_range, statuses, as_of)
    missing = missing_keys(expected_ids(spark, lo, hi, step, "emp_id"), rows, ["emp_id"])
    complete = missing.limit(1).count() == 0
    return rows.filter(F.lit(complete))


def user_name_clashes(accounts: DataFrame) -> DataFrame:
    """User names that more than one employee would get, from :func:`account_rows` of any employees."""
    return accounts.groupBy("user_name").agg(F.count(F.lit(1)).alias("employees"), F.min("emp_id").alias("first_emp_id")) \
                   .filter("employees > 1")


def publish_account_codes(spark: SparkSession, base: str, root: str, as_of=ACCOUNT_AS_OF,
                          lo: int = ID_LO, hi: int = ID_HI, step: int = ID_STEP) -> str:
    """Replace the published accounts only when every expected id is present."""
    t = Tables(spark, base)
    rows = account_rows(stepped_id_filter(t.employee, "emp_id", lo, hi, step), t.marital_status, as_of)
    expected = expected_ids(spark, lo, hi, step, "emp_id")
    return sinks.publish_checked(spark, root, {"accounts": rows}, {
        "missing_ids": lambda staged: missing_keys(expected, staged["accounts"], ["emp_id"])})


def account_report(accounts: DataFrame) -> DataFrame:
    return accounts.orderBy(F.col("emp_id").asc_nulls_last())


def employees_in_id_steps(employees: DataFrame, lo: int = ID_LO, hi: int = ID_HI,
                          step: int = ID_STEP) -> DataFrame:
    return stepped_id_filter(employees, "emp_id", lo, hi, step).select("emp_id", "run", "run_check")


def missing_employee_ids(spark: SparkSession, employees: DataFrame, statuses: DataFrame,
                         lo: int = ID_LO, step: int = ID_STEP) -> DataFrame:
    """Expected ids from ``lo`` up to the largest emp_id lacking an employee or a status row.

    The expected ids are a distributed ``range``; only the upper bound (one
    aggregate value) comes back to the driver.
    """
    hi = employees.agg(F.max("emp_id")).first()[0]
    if hi is None or hi < lo:
        return spark.createDataFrame([], "emp_id long, reason string")
    expected = expected_ids(spark, lo, hi, step, "emp_id")
    emp = employees.select("emp_id", "marital_status_id", F.lit(True).alias("__emp"))
    st = statuses.select("marital_status_id", F.lit(True).alias("__status"))
    checked = (expected.join(emp, "emp_id", "left")
                       .join(bounded_broadcast(st, 100_000), "marital_status_id", "left"))
    reason = (F.when(F.col("__emp").isNull(), F.lit("no_employee"))
               .when(F.col("__status").isNull(), F.lit("no_status")))
    return checked.select("emp_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def employee_service_years(employees: DataFrame, as_of=ACCOUNT_AS_OF) -> DataFrame:
    return employees.select("emp_id", service_years("hired_on", as_of).alias("service_years"),
                            whole_years("born_on", as_of).alias("age_years"))


# Entry points over a folder of tables ----------------------------------------------

def account_codes_job(spark, base, as_of=ACCOUNT_AS_OF, lo=ID_LO, hi=ID_HI, step=ID_STEP):
    t = Tables(spark, base)
    return account_codes(spark, t.employee, t.marital_status, as_of, lo, hi, step)


def account_report_job(spark, base, as_of=ACCOUNT_AS_OF, lo=ID_LO, hi=ID_HI, step=ID_STEP):
    return account_report(account_codes_job(spark, base, as_of, lo, hi, step))


def employees_in_id_steps_job(spark, base, lo=ID_LO, hi=ID_HI, step=ID_STEP):
    return employees_in_id_steps(Tables(spark, base).employee, lo, hi, step)


def missing_employee_ids_job(spark, base, lo=ID_LO, step=ID_STEP):
    t = Tables(spark, base)
    return missing_employee_ids(spark, t.employee, t.marital_status, lo, step)


def employee_service_years_job(spark, base, as_of=ACCOUNT_AS_OF):
    return employee_service_years(Tables(spark, base).employee, as_of)


def user_name_clashes_job(spark, base, as_of=ACCOUNT_AS_OF):
    t = Tables(spark, base)
    return user_name_clashes(account_rows(t.employee, t.marital_status, as_of))
