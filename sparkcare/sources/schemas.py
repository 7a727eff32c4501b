"""Declared schemas of the source tables.

Sources are read with these schemas rather than inferred ones, so a drifted
file fails loudly or casts predictably, and Parquet scans read only the
columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D, TS, DBL = (
    T.LongType(),
    T.IntegerType(),
    T.StringType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.DoubleType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "locations": _schema(
        ("location_id", I), ("name", S), ("state_province", S), ("mfl_code", I),
        ("facility_name", S), ("retired", I),
    ),
    "concepts": _schema(
        ("concept_name_id", I), ("concept_id", I), ("name", S), ("locale", S),
        ("locale_preferred", I), ("voided", I),
    ),
    "person": _schema(
        ("person_id", L), ("gender", S), ("birthdate", D), ("birthdate_estimated", I),
        ("dead", I), ("death_date", TS), ("voided", I), ("date_created", TS),
        ("date_changed", TS), ("date_voided", TS),
    ),
    "person_name": _schema(
        ("person_name_id", L), ("person_id", L), ("preferred", I), ("given_name", S),
        ("middle_name", S), ("family_name", S), ("voided", I), ("date_created", TS),
    ),
    "person_attribute": _schema(
        ("person_attribute_id", L), ("person_id", L), ("person_attribute_type_id", I),
        ("value", S), ("voided", I), ("date_created", TS), ("date_changed", TS),
    ),
    "patient_identifier": _schema(
        ("patient_identifier_id", L), ("patient_id", L), ("identifier_type", I),
        ("identifier", S), ("preferred", I), ("location_id", I), ("voided", I),
        ("date_created", TS),
    ),
    "patient_program": _schema(
        ("patient_program_id", L), ("patient_id", L), ("program_id", I), ("location_id", I),
        ("date_enrolled", TS), ("date_completed", TS), ("date_created", TS), ("voided", I),
    ),
    "encounter": _schema(
        ("encounter_id", L), ("patient_id", L), ("visit_id", L), ("encounter_type", I),
        ("encounter_datetime", TS), ("location_id", I), ("date_created", TS),
        ("date_changed", TS), ("voided", I),
    ),
    "obs": _schema(
        ("obs_id", L), ("person_id", L), ("encounter_id", L), ("order_id", L),
        ("obs_group_id", L), ("location_id", I), ("concept_id", I), ("obs_datetime", TS),
        ("value_coded", I), ("value_numeric", DBL), ("value_datetime", TS),
        ("value_text", S), ("value_drug", I), ("value_modifier", S), ("date_created", TS),
        ("voided", I),
    ),
    "hiv_summary": _schema(
        ("encounter_id", L), ("person_id", L), ("encounter_datetime", TS),
        ("encounter_type", I), ("visit_type", I), ("location_id", I),
        ("last_non_transit_location_id", I), ("is_clinical_encounter", I),
        ("next_clinical_datetime_hiv", TS), ("enrollment_date", TS), ("rtc_date", TS),
        ("death_date", TS), ("transfer_out_date", TS), ("patient_care_status", I),
        ("scheduled_visit", I), ("arv_first_regimen", S),
        ("arv_first_regimen_start_date", TS), ("arv_start_date", TS), ("cur_arv_meds", S),
        ("cur_arv_line", I), ("cur_arv_line_strict", I), ("cur_arv_adherence", S),
        ("cur_who_stage", I), ("height", DBL), ("weight", DBL), ("edd", TS),
        ("is_pregnant", I), ("is_mother_breastfeeding", I), ("vl_1", I), ("vl_1_date", TS),
        ("vl_2", I), ("vl_2_date", TS), ("cd4_1", DBL), ("cd4_1_date", TS), ("on_ipt", I),
        ("ipt_stop_date", TS), ("on_tb_tx", I), ("tb_tx_start_date", TS),
        ("tb_tx_stop_reason", I), ("date_created", TS),
    ),
    "lab_obs": _schema(
        ("person_id", L), ("location_id", I), ("test_datetime", TS), ("obs", S),
        ("date_created", TS), ("max_date_created", TS),
    ),
    "monthly_snapshots": _schema(
        ("person_id", L), ("endDate", D), ("location_id", I), ("status", S),
        ("on_art_this_month", I), ("started_art_this_month", I),
        ("vl_suppressed_12_month_cohort", I), ("days_since_rtc_date", I),
        ("enrollment_date", D), ("rtc_date", D), ("death_date", D),
    ),
    "person_address": _schema(
        ("person_address_id", L), ("person_id", L), ("address1", S), ("address2", S), ("voided", I), ("date_created", TS),
    ),
    "appointments": _schema(
        ("encounter_id", L), ("person_id", L), ("program_id", I), ("encounter_datetime", TS),
        ("location_id", I), ("is_clinical", I), ("next_clinical_encounter_datetime", TS),
        ("rtc_date", TS), ("date_created", TS),
    ),
    "hei_summary": _schema(
        ("encounter_id", L), ("person_id", L), ("mother_person_id", L), ("encounter_datetime", TS),
        ("location_id", I), ("is_clinical_encounter", I), ("next_clinical_datetime_hiv", TS),
        ("hiv_dna_pcr_1", I), ("hiv_dna_pcr_1_date", TS), ("hiv_dna_pcr_2", I), ("hiv_dna_pcr_2_date", TS),
        ("hiv_dna_pcr_3", I), ("hiv_dna_pcr_3_date", TS), ("hiv_dna_pcr_4", I), ("hiv_dna_pcr_4_date", TS),
        ("date_created", TS),
    ),
    "otz_visits": _schema(
        ("encounter_id", L), ("person_id", L), ("location_id", I), ("encounter_datetime", TS),
        ("otz_enrollment_date", TS), ("transfer_in_status", I), ("modules_previously_covered", S),
        ("modules_completed_today", S), ("support_group_involvement", I), ("remarks", S),
        ("transition_attrition_reason", S), ("outcome_date", TS), ("date_created", TS),
    ),
}

SOURCE_TABLES = tuple(SCHEMAS)

# Tables whose rows carry a person key, and the name of that key.
PERSON_KEY = {
    "person": "person_id",
    "person_name": "person_id",
    "person_attribute": "person_id",
    "patient_identifier": "patient_id",
    "patient_program": "patient_id",
    "encounter": "patient_id",
    "obs": "person_id",
    "hiv_summary": "person_id",
    "lab_obs": "person_id",
    "monthly_snapshots": "person_id",
}

# Feeds whose rows record when they were created, changed or voided: the
# feed's person key and its change-time columns (creation time first).
CHANGE_TIMES = {
    "encounter": ("patient_id", ["date_created", "date_changed"]),
    "obs": ("person_id", ["date_created"]),
    "hiv_summary": ("person_id", ["date_created"]),
    "lab_obs": ("person_id", ["date_created", "max_date_created"]),
    "person": ("person_id", ["date_created", "date_changed", "date_voided"]),
    "person_name": ("person_id", ["date_created"]),
    "person_attribute": ("person_id", ["date_created", "date_changed"]),
    "patient_identifier": ("patient_id", ["date_created"]),
    "patient_program": ("patient_id", ["date_created"]),
}
