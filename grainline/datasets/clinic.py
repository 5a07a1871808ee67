"""The clinic: patients, practitioners, appointments and their lifecycle log."""

from pyspark.sql import types as T

from grainline.model import MINUTE, Column, DatasetSpec, ForeignKey, TableSpec

ID = T.LongType()

PATIENTS = TableSpec(
    name="patients",
    grain="one row per patient",
    columns=(
        Column("patient_id", ID, comment="patient key"),
        Column("patient_name", T.StringType(), comment="name as written"),
        Column("birth_year", T.IntegerType(), True, "year of birth; null when unknown"),
        Column("city", T.StringType(), True, "city as written; null when unknown"),
        Column("risk_level", T.StringType(), True,
               "low, medium or high; null means not assessed, not low"),
    ),
    domains={"risk_level": ("low", "medium", "high")},
)

PRACTITIONERS = TableSpec(
    name="practitioners",
    grain="one row per practitioner",
    columns=(
        Column("practitioner_id", ID, comment="practitioner key"),
        Column("practitioner_name", T.StringType(), comment="name as written"),
        Column("specialty", T.StringType(), comment="medical specialty"),
    ),
)

APPOINTMENTS = TableSpec(
    name="appointments",
    grain="one row per appointment",
    columns=(
        Column("appointment_id", ID, comment="appointment key"),
        Column("patient_id", ID, comment="patient seen"),
        Column("practitioner_id", ID, comment="practitioner seeing the patient"),
        Column("scheduled_at", T.StringType(),
               comment="local wall-clock time as yyyy-MM-dd HH:mm text, no zone"),
        Column("status", T.StringType(), comment="completed, scheduled, cancelled or no_show"),
        Column("appointment_type", T.StringType(),
               comment="consultation, first_visit or follow_up"),
    ),
    foreign_keys=(ForeignKey("patient_id", "patients", "patient_id"),
                  ForeignKey("practitioner_id", "practitioners", "practitioner_id")),
    text_dates={"scheduled_at": MINUTE},
    domains={"status": ("completed", "scheduled", "cancelled", "no_show"),
             "appointment_type": ("consultation", "first_visit", "follow_up")},
)

APPOINTMENT_EVENTS = TableSpec(
    name="appointment_events",
    grain="one row per lifecycle event of an appointment",
    columns=(
        Column("event_id", ID, comment="event key; missing until assigned"),
        Column("appointment_id", ID, comment="appointment concerned"),
        Column("event_type", T.StringType(),
               comment="created, confirmed, checked_in, cancelled or no_show"),
        Column("event_time", T.StringType(), comment="yyyy-MM-dd HH:mm text, no zone"),
        Column("actor", T.StringType(), True, "who acted; null for a system event"),
    ),
    foreign_keys=(ForeignKey("appointment_id", "appointments", "appointment_id"),),
    text_dates={"event_time": MINUTE},
    domains={"event_type": ("created", "confirmed", "checked_in", "cancelled", "no_show")},
    key_assigned=True,
)

CLINIC = DatasetSpec(
    name="clinic",
    tables=(PATIENTS, PRACTITIONERS, APPOINTMENTS, APPOINTMENT_EVENTS),
    typed_view="appointments_typed",
    typed_table="appointments",
)
