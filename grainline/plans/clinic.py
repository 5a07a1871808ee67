"""Clinic jobs: the lifecycle state of appointments, schedules read as local
times, pattern matching in the C locale, NULL-aware risk filters and
workloads.

Times are read strictly as ``yyyy-MM-dd HH:mm`` into ``timestamp_ntz``: the
value equals the wall-clock text and no session zone can shift it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.functions.dates import month_start, strict_minute, weekday_sunday0
from grainline.functions.text import ascii_lower, like, like_ascii_ci
from grainline.operators.dedup import distinct_rows
from grainline.operators.numbering import number_rows
from grainline.plans.shop import fanout_audit, fanout_sql
from grainline.plans.sqltext import ascii_lower_sql, minute_sql
from grainline.sources.tables import read_table

# Lifecycle order of event types: at equal times the later stage wins.
LIFECYCLE = ("created", "confirmed", "checked_in", "cancelled", "no_show")

# Stored appointment status and the latest event types that agree with it.
AGREEING = {
    "completed": ("checked_in",),
    "cancelled": ("cancelled",),
    "no_show": ("no_show",),
    "scheduled": ("created", "confirmed"),
}


def lifecycle_rank(event_type):
    rank = F.lit(len(LIFECYCLE))
    for i, name in reversed(list(enumerate(LIFECYCLE))):
        rank = F.when(event_type == name, F.lit(i)).otherwise(rank)
    return rank


def latest_events(events: DataFrame) -> DataFrame:
    """(appointment_id, last_event_type, last_event_time, n_events) over the
    distinct events whose time reads; unknown types sort after the lifecycle
    in byte order."""
    readable = (distinct_rows(events)
                .withColumn("t", strict_minute("event_time"))
                .where(F.col("t").isNotNull()))
    last = F.max(F.struct(F.col("t"), lifecycle_rank(F.col("event_type")).alias("r"),
                          F.col("event_type")))
    return (readable.groupBy("appointment_id")
            .agg(last.alias("last"), F.count("*").alias("n_events"))
            .select("appointment_id", F.col("last.event_type").alias("last_event_type"),
                    F.col("last.t").alias("last_event_time"), "n_events"))


def appointment_latest_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest lifecycle event of each appointment by event time."""
    return latest_events(read_table(spark, source_dir, "appointment_events"))


_RANK_SQL = ("CASE event_type " + " ".join(f"WHEN '{n}' THEN {i}" for i, n in enumerate(LIFECYCLE))
             + f" ELSE {len(LIFECYCLE)} END")

APPOINTMENT_LATEST_EVENT_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM appointment_events),
     r AS (SELECT appointment_id, event_type, {minute_sql('event_time')} AS t, {_RANK_SQL} AS rk
           FROM e WHERE {minute_sql('event_time')} IS NOT NULL)
SELECT appointment_id,
       arg_max(event_type, (t, rk, event_type)) AS last_event_type,
       max(t) AS last_event_time, CAST(count(*) AS BIGINT) AS n_events
FROM r GROUP BY appointment_id
"""


def appointment_status_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments whose stored status contradicts their latest event."""
    appointments = read_table(spark, source_dir, "appointments").select("appointment_id", "status")
    latest = appointment_latest_event(spark, source_dir).select("appointment_id", "last_event_type")
    agree = F.lit(False)
    for status, types in AGREEING.items():
        agree = agree | ((F.col("status") == status) & F.col("last_event_type").isin(*types))
    return (appointments.join(latest, "appointment_id")
            .where(~F.coalesce(agree, F.lit(False)))
            .select("appointment_id", "status", "last_event_type"))


_AGREE_SQL = " OR ".join(
    f"(a.status = '{s}' AND l.last_event_type IN ({', '.join(repr(t) for t in ts)}))"
    for s, ts in AGREEING.items())

APPOINTMENT_STATUS_MISMATCHES_SQL = f"""
WITH l AS ({APPOINTMENT_LATEST_EVENT_SQL})
SELECT a.appointment_id, a.status, l.last_event_type
FROM appointments a JOIN l ON a.appointment_id = l.appointment_id
WHERE NOT coalesce({_AGREE_SQL}, false)
"""


def appointment_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes from an appointment's creation event to its scheduled time."""
    events = read_table(spark, source_dir, "appointment_events")
    created = (events.where(F.col("event_type") == "created")
               .select("appointment_id", strict_minute("event_time").alias("t"))
               .where(F.col("t").isNotNull())
               .groupBy("appointment_id").agg(F.min("t").alias("created_at")))
    scheduled = (read_table(spark, source_dir, "appointments")
                 .select("appointment_id", strict_minute("scheduled_at").alias("scheduled_at"))
                 .where(F.col("scheduled_at").isNotNull()))
    return scheduled.join(created, "appointment_id").select(
        "appointment_id", "created_at", "scheduled_at",
        F.timestamp_diff("MINUTE", F.col("created_at"), F.col("scheduled_at"))
         .cast("long").alias("lead_minutes"))


APPOINTMENT_LEAD_TIMES_SQL = f"""
WITH c AS (SELECT appointment_id, min({minute_sql('event_time')}) AS created_at
           FROM appointment_events WHERE event_type = 'created' AND {minute_sql('event_time')} IS NOT NULL
           GROUP BY appointment_id),
     s AS (SELECT appointment_id, {minute_sql('scheduled_at')} AS scheduled_at FROM appointments
           WHERE {minute_sql('scheduled_at')} IS NOT NULL)
SELECT s.appointment_id, c.created_at, s.scheduled_at,
       CAST(date_diff('minute', c.created_at, s.scheduled_at) AS BIGINT) AS lead_minutes
FROM s JOIN c ON s.appointment_id = c.appointment_id
"""


def appointment_step_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steps between consecutive lifecycle events of an appointment: how many,
    and the exact median and longest time in minutes.

    Events equal in appointment, type and time count once. Steps are counted per
    length before the median, which then weighs lengths by their counts."""
    events = (read_table(spark, source_dir, "appointment_events")
              .select("appointment_id", "event_type", strict_minute("event_time").alias("t"))
              .where(F.col("t").isNotNull()).distinct())
    order = Window.partitionBy("appointment_id").orderBy("t", lifecycle_rank(F.col("event_type")), "event_type")
    following = F.lead(F.struct("event_type", "t")).over(order)
    lengths = (events.withColumn("next", following).where(F.col("next").isNotNull())
               .groupBy(F.col("event_type").alias("from_event"), F.col("next.event_type").alias("to_event"),
                        F.timestamp_diff("MINUTE", F.col("t"), F.col("next.t")).alias("minutes"))
               .agg(F.count("*").alias("n")))
    return lengths.groupBy("from_event", "to_event").agg(
        F.sum("n").alias("n_steps"), F.percentile("minutes", 0.5, F.col("n")).alias("median_minutes"),
        F.max("minutes").cast("long").alias("max_minutes"))


APPOINTMENT_STEP_TIMES_SQL = f"""
WITH e AS (SELECT DISTINCT appointment_id, event_type, {minute_sql('event_time')} AS t FROM appointment_events
           WHERE {minute_sql('event_time')} IS NOT NULL),
     s AS (SELECT event_type AS from_event, lead(event_type) OVER steps AS to_event,
                  date_diff('minute', t, lead(t) OVER steps) AS minutes
           FROM e WINDOW steps AS (PARTITION BY appointment_id ORDER BY t, {_RANK_SQL}, event_type))
SELECT from_event, to_event, CAST(count(*) AS BIGINT) AS n_steps,
       CAST(median(minutes) AS DOUBLE) AS median_minutes, CAST(max(minutes) AS BIGINT) AS max_minutes
FROM s WHERE minutes IS NOT NULL GROUP BY 1, 2
"""


def appointments_by_month(spark:SparkSession, source_dir: str) -> DataFrame:
    """Appointments per month of their schedule and per status as written."""
    appointments = read_table(spark, source_dir, "appointments")
    return appointments.groupBy(
        month_start(strict_minute("scheduled_at")).alias("month"), "status").agg(
        F.count("*").alias("n_appointments"))


APPOINTMENTS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {minute_sql('scheduled_at')}) AS DATE) AS month, status,
       CAST(count(*) AS BIGINT) AS n_appointments
FROM appointments GROUP BY 1, 2
"""


def appointments_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointment counts by day of week (0 = Sunday) and hour of day."""
    ts = (read_table(spark, source_dir, "appointments")
          .select(strict_minute("scheduled_at").alias("ts")).where(F.col("ts").isNotNull()))
    return ts.groupBy(weekday_sunday0(F.col("ts")).cast("int").alias("weekday"),
                      F.hour("ts").cast("int").alias("hour")).agg(
        F.count("*").alias("n_appointments"))


APPOINTMENTS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(dayofweek(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_appointments
FROM (SELECT {minute_sql('scheduled_at')} AS ts FROM appointments) WHERE ts IS NOT NULL
GROUP BY 1, 2
"""


def events_by_actor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct events per actor as written and event type; null actors apart."""
    events = distinct_rows(read_table(spark, source_dir, "appointment_events"))
    return events.groupBy("actor", "event_type").agg(F.count("*").alias("n_events"))


EVENTS_BY_ACTOR_SQL = """
SELECT actor, event_type, CAST(count(*) AS BIGINT) AS n_events
FROM (SELECT DISTINCT * FROM appointment_events) GROUP BY actor, event_type
"""


def typed_appointments(appointments: DataFrame) -> DataFrame:
    return appointments.withColumn("scheduled_at", strict_minute("scheduled_at"))


def appointments_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every appointment row with its schedule read as a local timestamp."""
    return typed_appointments(read_table(spark, source_dir, "appointments"))


APPOINTMENTS_TYPED_SQL = f"""
SELECT appointment_id, patient_id, practitioner_id, {minute_sql('scheduled_at')} AS scheduled_at,
       status, appointment_type
FROM appointments
"""


def clinic_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments alone, joined to their events, and distinct after the join."""
    return fanout_audit(read_table(spark, source_dir, "appointments"),
                        read_table(spark, source_dir, "appointment_events"), "appointment_id")


CLINIC_FANOUT_AUDIT_SQL = fanout_sql("appointments", "appointment_events", "appointment_id")


def patients_city_like(spark: SparkSession, source_dir: str, pattern: str = "valmont") -> DataFrame:
    """Patients whose whole city matches ``pattern`` case-sensitively."""
    patients = read_table(spark, source_dir, "patients")
    return patients.where(like("city", pattern)).select("patient_id", "city")


PATIENTS_CITY_LIKE_SQL = "SELECT patient_id, city FROM patients WHERE city LIKE 'valmont'"


def patients_city_ilike(spark: SparkSession, source_dir: str, pattern: str = "valmont") -> DataFrame:
    """Patients whose city matches ``pattern`` with ASCII letters folded only."""
    patients = read_table(spark, source_dir, "patients")
    return patients.where(like_ascii_ci(F.col("city"), pattern)).select("patient_id", "city")


PATIENTS_CITY_ILIKE_SQL = f"SELECT patient_id, city FROM patients WHERE {ascii_lower_sql('city')} LIKE 'valmont'"


def patients_not_high_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assessed patients whose risk level is not exactly 'high'."""
    patients = read_table(spark, source_dir, "patients")
    return patients.where(F.col("risk_level") != "high").select("patient_id", "risk_level")


PATIENTS_NOT_HIGH_RISK_SQL = "SELECT patient_id, risk_level FROM patients WHERE risk_level <> 'high'"


def patients_risk_unassessed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients whose risk was never assessed (null risk level)."""
    patients = read_table(spark, source_dir, "patients")
    return patients.where(F.col("risk_level").isNull()).select("patient_id", "patient_name")


PATIENTS_RISK_UNASSESSED_SQL = "SELECT patient_id, patient_name FROM patients WHERE risk_level IS NULL"


def patients_sorted_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients ranked by city in byte order, unknown cities last, ties by id."""
    patients = read_table(spark, source_dir, "patients").select("patient_id", "city")
    return number_rows(patients, [F.col("city").asc_nulls_last(), F.col("patient_id").asc()],
                       out="city_rank")


PATIENTS_SORTED_BY_CITY_SQL = """
SELECT patient_id, city,
       CAST(row_number() OVER (ORDER BY city ASC NULLS LAST, patient_id) AS BIGINT) AS city_rank
FROM patients
"""


def city_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients per ASCII-folded city with the number of spellings seen."""
    patients = read_table(spark, source_dir, "patients")
    return patients.groupBy(ascii_lower("city").alias("city_key")).agg(
        F.count("*").alias("n_patients"), F.count_distinct("city").alias("n_spellings"))


CITY_SPELLINGS_SQL = f"""
SELECT {ascii_lower_sql('city')} AS city_key, CAST(count(*) AS BIGINT) AS n_patients,
       CAST(count(DISTINCT city) AS BIGINT) AS n_spellings
FROM patients GROUP BY 1
"""

_OUTCOMES = ("completed", "cancelled", "no_show", "scheduled")


def practitioner_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments per practitioner by outcome, with the no-show rate.

    Appointments are counted per practitioner first, so the busiest
    practitioner is combined map-side and the join meets one row each.
    """
    appointments = read_table(spark, source_dir, "appointments")
    counts = appointments.groupBy("practitioner_id").agg(
        F.count("*").alias("n_appointments"),
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in _OUTCOMES])
    practitioners = read_table(spark, source_dir, "practitioners")
    out = practitioners.join(counts, "practitioner_id", "left")
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c)
              for c in ["n_appointments", *[f"n_{s}" for s in _OUTCOMES]]]
    out = out.select("practitioner_id", "practitioner_name", "specialty", *filled)
    seen = F.col("n_completed") + F.col("n_no_show")
    return out.withColumn("no_show_rate",
                          F.when(seen > 0, F.col("n_no_show").cast("double") / seen))


PRACTITIONER_WORKLOAD_SQL = """
WITH c AS (SELECT practitioner_id, count(*) AS n_appointments,
                  count(*) FILTER (WHERE status = 'completed') AS n_completed,
                  count(*) FILTER (WHERE status = 'cancelled') AS n_cancelled,
                  count(*) FILTER (WHERE status = 'no_show') AS n_no_show,
                  count(*) FILTER (WHERE status = 'scheduled') AS n_scheduled
           FROM appointments GROUP BY practitioner_id)
SELECT p.practitioner_id, p.practitioner_name, p.specialty,
       CAST(coalesce(n_appointments, 0) AS BIGINT) AS n_appointments,
       CAST(coalesce(n_completed, 0) AS BIGINT) AS n_completed,
       CAST(coalesce(n_cancelled, 0) AS BIGINT) AS n_cancelled,
       CAST(coalesce(n_no_show, 0) AS BIGINT) AS n_no_show,
       CAST(coalesce(n_scheduled, 0) AS BIGINT) AS n_scheduled,
       CASE WHEN coalesce(n_completed, 0) + coalesce(n_no_show, 0) > 0
            THEN CAST(n_no_show AS DOUBLE) / (n_completed + n_no_show) END AS no_show_rate
FROM practitioners p LEFT JOIN c ON p.practitioner_id = c.practitioner_id
"""


def patient_visit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's appointment counts by outcome and scheduled time span."""
    appointments = read_table(spark, source_dir, "appointments")
    ts = strict_minute("scheduled_at")
    return appointments.groupBy("patient_id").agg(
        F.count("*").alias("n_appointments"),
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("completed", "cancelled", "no_show")],
        F.min(ts).alias("first_scheduled"), F.max(ts).alias("last_scheduled"))


PATIENT_VISIT_SUMMARY_SQL = f"""
SELECT patient_id, CAST(count(*) AS BIGINT) AS n_appointments,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS n_completed,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS n_cancelled,
       CAST(count(*) FILTER (WHERE status = 'no_show') AS BIGINT) AS n_no_show,
       min({minute_sql('scheduled_at')}) AS first_scheduled,
       max({minute_sql('scheduled_at')}) AS last_scheduled
FROM appointments GROUP BY patient_id
"""


def patient_practitioner_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known patient and practitioner pairs with their number of appointments."""
    pairs = read_table(spark, source_dir, "appointments").groupBy(
        "patient_id", "practitioner_id").agg(F.count("*").alias("n_appointments"))
    patients = read_table(spark, source_dir, "patients").select("patient_id", "patient_name")
    practitioners = read_table(spark, source_dir, "practitioners").select(
        "practitioner_id", "practitioner_name")
    return (pairs.join(patients, "patient_id").join(practitioners, "practitioner_id")
            .select("patient_id", "practitioner_id", "patient_name", "practitioner_name",
                    "n_appointments"))


PATIENT_PRACTITIONER_PAIRS_SQL = """
SELECT a.patient_id, a.practitioner_id, p.patient_name, r.practitioner_name,
       CAST(count(*) AS BIGINT) AS n_appointments
FROM appointments a JOIN patients p ON a.patient_id = p.patient_id
JOIN practitioners r ON a.practitioner_id = r.practitioner_id
GROUP BY 1, 2, 3, 4
"""


def practitioner_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments per practitioner and day, with the busiest hour of the day
    (the earliest hour among equally busy ones). Unreadable schedules are left
    out; every status counts. Appointments are counted per hour first, so even
    the busiest desk reaches the final aggregate as 24 rows a day."""
    ts = strict_minute("scheduled_at")
    per_hour = (read_table(spark, source_dir, "appointments")
                .select("practitioner_id", ts.alias("ts")).where(F.col("ts").isNotNull())
                .groupBy("practitioner_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"))
                .agg(F.count("*").alias("n")))
    busiest = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return (per_hour.groupBy("practitioner_id", "day")
            .agg(F.sum("n").cast("long").alias("n_appointments"), busiest.alias("b"))
            .select("practitioner_id", "day", "n_appointments",
                    (-F.col("b.neg_hour")).cast("int").alias("busiest_hour"),
                    F.col("b.n").alias("busiest_hour_appointments")))


PRACTITIONER_DAILY_LOAD_SQL = f"""
WITH h AS (SELECT practitioner_id, CAST(ts AS DATE) AS day, hour(ts) AS hour, count(*) AS n
           FROM (SELECT practitioner_id, {minute_sql('scheduled_at')} AS ts FROM appointments)
           WHERE ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT practitioner_id, day, CAST(sum(n) AS BIGINT) AS n_appointments,
       CAST(arg_max(hour, (n, -hour)) AS INTEGER) AS busiest_hour,
       CAST(max(n) AS BIGINT) AS busiest_hour_appointments
FROM h GROUP BY 1, 2
"""
