"""Clinic jobs: label repair, late-payment fines and community-service staff assignment.

Inputs are DataFrames with these columns:

* ``patients``    - ``pac_run``, ``pac_check``, name parts, ``born_on``;
* ``doctors``     - ``doctor_run``, ``doctor_check``, name parts, ``phone``, ``unit_id``;
* ``units``, ``specialties`` - ``unit_id``/``specialty_id`` and ``name``;
* ``visits``      - ``visit_id``, ``pac_run``, ``specialty_id``, ``doctor_run``, ``visited_at``;
* ``payments``    - ``visit_id``, ``due_on``, ``paid_on`` (nullable);
* ``age_bands``   - ``age_low``, ``age_high``, ``discount_pct`` (overlaps allowed).

Label tables are small rule data; visits and payments are the facts and are
only aggregated or joined by key.  Rates, destinations and the mailbox rule
are column expressions (no per-row Python).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import in_window, ts_literal, whole_years, year_bounds
from ledgerline.functions.ids import run_padded
from ledgerline.functions.names import fold, name_fixed
from ledgerline.functions.rules import decision_table, rate_lookup
from ledgerline.operators.filters import late_rows
from ledgerline.operators.bands import BandTable
from ledgerline.operators.joins import bounded_broadcast, join_on_parsed_id

# Daily late-payment fine (pesos) by folded specialty name; other specialties pay 0.
SPECIALTY_DAILY_RATES = {
    "CIRUGIA GENERAL": 1200,
    "DERMATOLOGIA": 1200,
    "ORTOPEDIA Y TRAUMATOLOGIA": 1300,
    "INMUNOLOGIA": 1700,
    "OTORRINOLARINGOLOGIA": 1700,
    "FISIATRIA": 1900,
    "MEDICINA INTERNA": 1900,
    "MEDICINA GENERAL": 1100,
    "PSIQUIATRIA ADULTOS": 2000,
    "CIRUGIA DIGESTIVA": 2300,
    "REUMATOLOGIA": 2300,
}

# Community-service destinations, numbered 1 to 4.
DESTINATIONS = {
    1: "Servicio de Atención Primaria de Urgencia (SAPU)",
    2: "Centros de Salud Familiar (CESFAM)",
    3: "Consultorios Generales",
    4: "Hospitales del área de la Salud Pública",
}
# Destination by folded unit name: (units, destination with at most 3 visits, destination above 3).
UNIT_DESTINATION_RULES = [
    (["ATENCION ADULTO", "ATENCION AMBULATORIA"], 1, 1),
    (["ATENCION URGENCIA"], 1, 4),
    (["CARDIOLOGIA", "ONCOLOGICA"], 4, 4),
    (["CIRUGIA", "CIRUGIA PLASTICA"], 1, 4),
    (["PACIENTE CRITICO"], 4, 4),
    (["PSIQUIATRIA Y SALUD MENTAL"], 2, 2),
    (["TRAUMATOLOGIA ADULTO"], 1, 4),
]
DEFAULT_DESTINATION = 3
VISIT_THRESHOLD = 3
# Institutional mail domain appended to every doctor mailbox.
EMAIL_DOMAIN = "@medicocktk.cl"
EMAIL_WIDTH = 25
#: Stands in a text for a letter that was lost.
LOST = "\ufffd"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Rules -------------------------------------------------------------------------

def specialty_fine_rate(name) -> Column:
    """Daily fine for a specialty label (folded before matching)."""
    return rate_lookup(fold(_c(name)), SPECIALTY_DAILY_RATES, 0).cast("long")


def unit_destination(unit_name, visits) -> Column:
    """Destination label for a unit and a yearly visit count."""
    folded = fold(_c(unit_name))
    low = _c(visits) <= VISIT_THRESHOLD
    return decision_table(
        [(folded.isin(names),
          F.when(low, F.lit(DESTINATIONS[at_most])).otherwise(F.lit(DESTINATIONS[above])))
         for names, at_most, above in UNIT_DESTINATION_RULES],
        DESTINATIONS[DEFAULT_DESTINATION])


def _from_end(text: Column, k: int) -> Column:
    return F.when(F.length(text) >= k, F.substring(text, -k, 1)).otherwise(F.lit(""))


def doctor_email(unit_name, surname, phone) -> Column:
    """Two unit letters, surname's third- and second-last letters, last 7 phone digits, domain; cut to 25."""
    s = fold(_c(surname))
    phone7 = F.lpad((_c(phone) % 10_000_000).cast("string"), 7, "0")
    return F.substring(F.concat(F.substring(fold(_c(unit_name)), 1, 2),
                                F.lower(F.concat(_from_end(s, 3), _from_end(s, 2))),
                                phone7, F.lit(EMAIL_DOMAIN)), 1, EMAIL_WIDTH)


# Text repair ----------------------------------------------------------------------

def patch_by_key(df: DataFrame, fixes: DataFrame, key: str, col: str) -> DataFrame:
    """Overwrite ``col`` from a keyed correction table (``key``, ``value``); others unchanged."""
    f = fixes.select(F.col("key").alias(key), F.col("value").alias("__fix"))
    return (df.join(bounded_broadcast(f, 1_000_000), key, "left")
              .withColumn(col, F.coalesce(F.col("__fix"), F.col(col))).drop("__fix")
              .select(*df.columns))


def patch_by_value(df: DataFrame, fixes: DataFrame, columns: list[str], trimmed: bool = False) -> DataFrame:
    """Replace exact corrupt values column by column from (``column``, ``bad``, ``good``) rows.

    With ``trimmed`` the spaces around a stored value don't count, as in :func:`value_corrections`.
    """
    out = df
    for col in columns:
        f = (fixes.filter(F.col("column") == col)
                  .select(F.col("bad").alias(f"__bad_{col}"), F.col("good").alias(f"__good_{col}")))
        value = F.trim(col) if trimmed else F.col(col)
        out = (out.join(bounded_broadcast(f, 1_000_000), value == F.col(f"__bad_{col}"), "left")
                  .withColumn(col, F.coalesce(F.col(f"__good_{col}"), F.col(col)))
                  .drop(f"__bad_{col}", f"__good_{col}"))
    return out.select(*df.columns)


def value_corrections(df: DataFrame, columns: list[str]) -> DataFrame:
    """Works out what the damaged values of each column were, from the intact ones.

    A value that holds U+FFFD may have been any intact value of its column that is as long,
    has a character beyond ASCII wherever a letter was lost, and is the same elsewhere.  It is
    restored to the one that most rows hold; if several do, or none fits, ``restored`` is null.
    """
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.trim(c).alias("value")) for c in columns])))
    # Damaged and intact values meet on their text with every character beyond ASCII blotted out.
    values = stacked.filter("value is not null").groupBy("field", "value").agg(F.count(F.lit(1)).alias("held")).select(
        "*", F.regexp_replace("value", r"[^\x00-\x7F]", LOST).alias("outline"))
    damaged = values.filter(F.contains("value", F.lit(LOST))).select("field", "outline", F.col("value").alias("damaged"), F.col("held").alias("clients"))
    intact = values.filter(~F.contains("value", F.lit(LOST))).select("field", "outline", F.col("value").alias("candidate"), "held")
    agrees = F.forall(F.sequence(F.lit(1), F.length("damaged")), lambda i: F.substring("damaged", i, F.lit(1)).isin(
        F.lit(LOST), F.substring("candidate", i, F.lit(1))))
    fits = damaged.join(intact, ["field", "outline"]).filter((F.length("damaged") > 0) & agrees)
    by_count = fits.groupBy("field", "damaged", "held").agg(F.count(F.lit(1)).alias("n"), F.min("candidate").alias("candidate"))
    best = by_count.groupBy("field", "damaged").agg(F.sum("n").alias("candidates"), F.max(F.struct("held", "n", "candidate")).alias("top"))
    return damaged.join(best, ["field", "damaged"], "left").select(
        "field", "damaged", "clients", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("top.n") == 1, F.col("top.candidate")).alias("restored"))


def as_value_fixes(corrections: DataFrame) -> DataFrame:
    """The restored rows of :func:`value_corrections` as the correction list of :func:`patch_by_value`."""
    return corrections.filter("restored is not null").select(
        F.col("field").alias("column"), F.col("damaged").alias("bad"), F.col("restored").alias("good"))


def repair_text(labels: Mapping[str, tuple[DataFrame, str, str]], keyed_fixes: DataFrame,
                people: Mapping[str, tuple[DataFrame, list[str]]], value_fixes: DataFrame
                ) -> dict[str, DataFrame]:
    """Repaired copies of label tables (keyed fixes) and person tables (exact-value fixes).

    ``labels`` maps a table name to ``(df, key column, label column)``;
    ``keyed_fixes`` has ``table``, ``key`` and ``value``.  ``people`` maps a
    table name to ``(df, name columns)``; ``value_fixes`` has ``column``,
    ``bad`` and ``good``.
    """
    out = {}
    for name, (df, key, col) in labels.items():
        fixes = keyed_fixes.filter(F.col("table") == name).select("key", "value")
        out[name] = patch_by_key(df, fixes, key, col)
    for name, (df, cols) in people.items():
        out[name] = patch_by_value(df, value_fixes, cols)
    return out


def repair_log(before: Mapping[str, tuple[DataFrame, str, list[str]]],
               after: Mapping[str, DataFrame]) -> DataFrame:
    """One row per changed value: table, key, column, old and new text."""
    parts = []
    for name, (df, key, cols) in before.items():
        new = after[name]
        for col in cols:
            old = df.select(F.col(key).cast("string").alias("key"), F.col(col).alias("before"))
            fixed = new.select(F.col(key).cast("string").alias("key"), F.col(col).alias("after"))
            changed = (old.join(fixed, "key").filter(~F.col("before").eqNullSafe(F.col("after")))
                          .select(F.lit(name).alias("table"), "key", F.lit(col).alias("column"),
                                  "before", "after"))
            parts.append(changed.dropDuplicates(["key", "before", "after"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Late-payment fines ------------------------------------------------------------------

def late_payment_fines(payments: DataFrame, visits: DataFrame, patients: DataFrame,
                       specialties: DataFrame, age_bands: DataFrame, year: int) -> DataFrame:
    """Fines for visit payments due in ``year - 1`` and paid on a later calendar day.

    ``fine = round(days_late * daily_rate * (1 - discount / 100))``; the
    discount is the largest (rounded) percentage among age bands containing
    the patient's age on 31 December of that year, else 0.  Halves round up.
    """
    report_year = year - 1
    lo, hi = year_bounds(f"{report_year}-01-01")
    late = late_rows(payments.filter(in_window("due_on", lo, hi)), "due_on", "paid_on")
    rows = (late.join(visits.select("visit_id", "pac_run", "specialty_id"), "visit_id")
                .join(patients, "pac_run")
                .join(bounded_broadcast(specialties.select("specialty_id", F.col("name").alias("specialty")),
                                        100_000), "specialty_id"))
    age = whole_years("born_on", f"{report_year}-12-31")
    whole = age_bands.withColumn("discount_pct", F.round(F.col("discount_pct").cast("decimal(9,4)"), 0))
    bands = BandTable(whole.filter("discount_pct is not null"), "age_low", "age_high", "discount_pct")
    rows = bands.attach(rows, age.cast("long"), largest="discount_pct")
    discount = F.coalesce(F.col("discount_pct"), F.lit(0))
    base = F.col("days_late").cast("decimal(20,0)") * specialty_fine_rate("specialty").cast("decimal(20,0)")
    factor = F.lit(1).cast("decimal(10,4)") - discount.cast("decimal(10,4)") / F.lit(100)
    fine = F.round(base * factor, 0).cast("long")
    return rows.select(
        "pac_run", "pac_check",
        name_fixed("first_name", "middle_name", "last_name", "mother_last_name").alias("patient_name"),
        "visit_id", "due_on", "paid_on", F.col("days_late").cast("long").alias("days_late"),
        "specialty", fine.alias("fine"))


def overdue_visit_debt(bills: DataFrame, patients: DataFrame, as_of) -> DataFrame:
    """Who owed the clinic for visits on the day ``as_of``: amount, number of payments, longest delay.

    ``bills`` holds ``patient_run``, ``due_on``, ``amount`` and ``paid_on``.  A bill counts when it
    was due before that day and not paid by its end, so the state of a past day can be asked for
    after later payments have come in.  Patients who are not in ``patients`` stay in the result.
    """
    day = F.to_date(ts_literal(as_of))
    overdue = bills.filter((F.to_date("due_on") < day) & (F.col("paid_on").isNull() | (F.to_date("paid_on") > day)))
    debts = overdue.groupBy("patient_run").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("long").alias("owed"),
        F.datediff(day, F.min(F.to_date("due_on"))).alias("days_late"))
    known = patients.select("patient_run").distinct().withColumn("known", F.lit(True))
    return debts.join(known, "patient_run", "left").select(
        "patient_run", F.coalesce("known", F.lit(False)).alias("registered"), "payments", "owed", "days_late")


def patient_year_account(bills: DataFrame, patients: DataFrame, age_bands: DataFrame, year: int) -> DataFrame:
    """What every patient was billed for ``year``, has not paid, paid late and is fined for it.

    ``bills`` also holds the ``daily_rate`` of the visit.  The discount depends on the patient's
    age alone, so days times rate are summed per patient before it is applied.
    """
    lo, hi = year_bounds(f"{year}-01-01")
    days = F.datediff(F.to_date("paid_on"), F.to_date("due_on"))
    late = F.coalesce(days > 0, F.lit(False))
    sums = bills.filter(in_window("due_on", lo, hi)).groupBy("patient_run").agg(
        F.sum("amount").alias("billed"), F.sum(F.when(F.col("paid_on").isNull(), F.col("amount"))).alias("unpaid"),
        F.count_if(late).alias("late"), F.sum(F.when(late, days.cast("long") * F.col("daily_rate"))).alias("full_fine"))
    age = whole_years("born_on", f"{year}-12-31").cast("long")
    aged = BandTable(age_bands, "age_low", "age_high", "discount_pct").attach(patients.select("patient_run", "born_on"), age, largest="discount")
    share = F.lit(1) - F.coalesce("discount", F.lit(0)).cast("decimal(9,4)") / 100
    account = aged.join(sums, "patient_run", "left").withColumn("fine", F.round(F.col("full_fine").cast("decimal(20,0)") * share))
    return account.select("patient_run", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("billed", "unpaid", "late", "fine")])


def fines_report(fines: DataFrame) -> DataFrame:
    return fines.orderBy(F.col("due_on").asc_nulls_last(), F.col("patient_name").asc_nulls_last())


# Staff assignment ----------------------------------------------------------------------

def staff_assignment(doctors: DataFrame, units: DataFrame, visits: DataFrame, as_of) -> DataFrame:
    """Doctors below the previous year's peak visit count, with destination and mailbox.

    Visits are counted per doctor (map-side combined); the peak is one global
    aggregate joined back as a single broadcast row.  Ties at the peak drop
    out and a year without visits assigns nobody.
    """
    lo, hi = year_bounds(as_of, -1)
    counts = (visits.select("doctor_run", "visited_at").filter(in_window("visited_at", lo, hi))
                    .groupBy("doctor_run").agg(F.count(F.lit(1)).alias("n")))
    peak = counts.agg(F.coalesce(F.max("n"), F.lit(0)).alias("__peak"))
    docs = (doctors.join(bounded_broadcast(units.select("unit_id", F.col("name").alias("unit")), 100_000),
                         "unit_id")
                   .join(counts, "doctor_run", "left")
                   .withColumn("visits", F.coalesce(F.col("n"), F.lit(0))))
    below = docs.join(F.broadcast(peak), F.col("visits") < F.col("__peak"), "inner")
    return below.select(
        "unit",
        run_padded("doctor_run", "doctor_check").alias("doctor_run"),
        name_fixed("first_name", "middle_name", "last_name", "mother_last_name").alias("doctor_name"),
        doctor_email("unit", "last_name", "phone").alias("email"),
        F.col("visits").cast("long").alias("visits"),
        unit_destination("unit", "visits").alias("destination"))


def assignment_report(assignments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Assignments by unit and by the doctor's surname, found again through the formatted id."""
    docs = doctors.select(F.col("doctor_run").alias("__run"), F.col("last_name").alias("__surname"))
    joined = join_on_parsed_id(assignments, "doctor_run", docs, "__run")
    return (joined.orderBy(F.col("unit").asc_nulls_last(), F.col("__surname").asc_nulls_last())
                  .select(*assignments.columns))
