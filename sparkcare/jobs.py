"""Ready-to-run jobs: each takes (spark, location of the source tables)
and returns the job's result DataFrame with default parameters.

They are thin: open the sources, call the library function. Use the
library functions directly to pass other parameters (reporting date,
period, sites, output folders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkcare.config import Period, ReportConfig
from sparkcare.plans import baselines, calendar, clinical, covid, exports, forms, indicators, mnch
from sparkcare.plans import patients, registrations, snapshots
from sparkcare.plans import delivery, docket_changes, extract_tables, followup, quality, refresh
from sparkcare.operators.obs import pack_obs
from sparkcare.session import work_dir
from sparkcare.sources.loader import Sources, load_sources
from sparkcare.streaming import refresh as streaming_refresh


def _src(spark: SparkSession, location: str) -> Sources:
    return load_sources(spark, location)


CFG = ReportConfig()
PERIOD = Period()


# Patient level ------------------------------------------------------------

def patient_care_status(spark: SparkSession, location: str) -> DataFrame:
    return patients.patient_care_status(_src(spark, location), CFG)


def care_status_counts(spark: SparkSession, location: str) -> DataFrame:
    return patients.care_status_counts(_src(spark, location), CFG)


def patients_extract(spark: SparkSession, location: str) -> DataFrame:
    return patients.patients_extract(_src(spark, location), CFG)


def person_profile(spark: SparkSession, location: str) -> DataFrame:
    return patients.person_profile(_src(spark, location))


def linkage_keys(spark: SparkSession, location: str) -> DataFrame:
    return patients.linkage_keys(_src(spark, location))


def regimen_names(spark: SparkSession, location: str) -> DataFrame:
    return patients.regimen_names(_src(spark, location))


def test_patients(spark: SparkSession, location: str) -> DataFrame:
    return patients.test_patients(_src(spark, location))


# Clinical extracts ----------------------------------------------------------

def patient_status_extract(spark: SparkSession, location: str) -> DataFrame:
    return clinical.patient_status_extract(_src(spark, location), CFG)


def patient_art_extract(spark: SparkSession, location: str) -> DataFrame:
    return clinical.patient_art_extract(_src(spark, location), CFG)


def visits_extract(spark: SparkSession, location: str) -> DataFrame:
    return clinical.visits_extract(_src(spark, location), CFG)


def pharmacy_extract(spark: SparkSession, location: str) -> DataFrame:
    return clinical.pharmacy_extract(_src(spark, location), CFG)


def labs_extract(spark: SparkSession, location: str) -> DataFrame:
    return clinical.labs_extract(_src(spark, location), CFG)


def adverse_events_extract(spark: SparkSession, location: str) -> DataFrame:
    return clinical.adverse_events_extract(_src(spark, location), CFG)


def lab_results_long(spark: SparkSession, location: str) -> DataFrame:
    return baselines.lab_results_long(_src(spark, location))


def baselines_extract(spark: SparkSession, location: str) -> DataFrame:
    return baselines.baselines_extract(_src(spark, location), CFG)


def baselines_detail_extract(spark: SparkSession, location: str) -> DataFrame:
    return baselines.baselines_detail_extract(_src(spark, location), CFG)


def encounter_obs_packed(spark: SparkSession, location: str) -> DataFrame:
    src = _src(spark, location)
    return pack_obs(src["obs"], src["encounter"])


# Form extracts ---------------------------------------------------------------

def covid_vaccination_history(spark: SparkSession, location: str) -> DataFrame:
    return covid.covid_vaccination_history(_src(spark, location), CFG)


def covid_extract(spark: SparkSession, location: str) -> DataFrame:
    return covid.covid_extract(_src(spark, location), CFG)


def defaulter_tracing_extract(spark: SparkSession, location: str) -> DataFrame:
    return forms.defaulter_tracing_extract(_src(spark, location), CFG)


def tb_screening_extract(spark: SparkSession, location: str) -> DataFrame:
    return forms.tb_screening_extract(_src(spark, location), CFG)


def adherence_counselling_extract(spark: SparkSession, location: str) -> DataFrame:
    return forms.adherence_counselling_extract(_src(spark, location), CFG)


def depression_screening_extract(spark: SparkSession, location: str) -> DataFrame:
    return forms.depression_screening_extract(_src(spark, location), CFG)


def gbv_screening_extract(spark: SparkSession, location: str) -> DataFrame:
    return forms.gbv_screening_extract(_src(spark, location), CFG)


def alcohol_screening_extract(spark: SparkSession, location: str) -> DataFrame:
    return forms.alcohol_screening_extract(_src(spark, location), CFG)


def allergies_chronic_illness_extract(spark: SparkSession, location: str) -> DataFrame:
    return forms.allergies_chronic_illness_extract(_src(spark, location), CFG)


def contact_listing_extract(spark: SparkSession, location: str) -> DataFrame:
    return forms.contact_listing_extract(_src(spark, location), CFG)


def ovc_visits_extract(spark: SparkSession, location: str) -> DataFrame:
    return forms.ovc_visits_extract(_src(spark, location), CFG)


# Maternal and child health -----------------------------------------------------

def mnch_patients_extract(spark: SparkSession, location: str) -> DataFrame:
    return mnch.mnch_patients_extract(_src(spark, location), CFG)


def mnch_art_extract(spark: SparkSession, location: str) -> DataFrame:
    return mnch.mnch_art_extract(_src(spark, location), CFG)


def mnch_infants_extract(spark: SparkSession, location: str) -> DataFrame:
    return mnch.mnch_infants_extract(_src(spark, location), CFG)


# Period snapshots and indicators -------------------------------------------------

def art_cohort_current(spark: SparkSession, location: str) -> DataFrame:
    return snapshots.art_cohort_current(_src(spark, location), PERIOD)


def patients_current(spark: SparkSession, location: str) -> DataFrame:
    return snapshots.patients_current(_src(spark, location), PERIOD)


def patients_initial(spark: SparkSession, location: str) -> DataFrame:
    return snapshots.patients_initial(_src(spark, location), PERIOD)


def second_visit(spark: SparkSession, location: str) -> DataFrame:
    return snapshots.second_visit(_src(spark, location), PERIOD)


def last_outreach(spark: SparkSession, location: str) -> DataFrame:
    return snapshots.last_outreach(_src(spark, location), PERIOD)


def ltfu_details(spark: SparkSession, location: str) -> DataFrame:
    return snapshots.ltfu_details(_src(spark, location), PERIOD)


def latest_demographics(spark: SparkSession, location: str) -> DataFrame:
    return snapshots.latest_demographics(_src(spark, location), PERIOD)


def facility_indicators(spark: SparkSession, location: str) -> DataFrame:
    return indicators.facility_indicators(_src(spark, location))


def facility_metrics_export(spark: SparkSession, location: str) -> DataFrame:
    return indicators.facility_metrics_export(_src(spark, location))


def reporting_calendar(spark: SparkSession, location: str) -> DataFrame:
    return calendar.reporting_calendar(_src(spark, location))


def relative_weeks(spark: SparkSession, location: str) -> DataFrame:
    return calendar.relative_weeks(_src(spark, location))


def week_bounds(spark: SparkSession, location: str) -> DataFrame:
    return calendar.week_bounds(_src(spark, location))


# Site dockets ----------------------------------------------------------------------

def patients_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.patients_export(_src(spark, location), CFG)


def patient_status_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.patient_status_export(_src(spark, location), CFG)


def patient_art_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.patient_art_export(_src(spark, location), CFG)


def visits_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.visits_export(_src(spark, location), CFG)


def pharmacy_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.pharmacy_export(_src(spark, location), CFG)


def labs_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.labs_export(_src(spark, location), CFG)


def baselines_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.baselines_export(_src(spark, location), CFG)


def covid_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.covid_export(_src(spark, location), CFG)


def covid_assessment_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.covid_assessment_export(_src(spark, location), CFG)


def defaulter_tracing_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.defaulter_tracing_export(_src(spark, location), CFG)


def gbv_screening_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.gbv_screening_export(_src(spark, location), CFG)


def adherence_counselling_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.adherence_counselling_export(_src(spark, location), CFG)


def depression_screening_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.depression_screening_export(_src(spark, location), CFG)


def tb_screening_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.tb_screening_export(_src(spark, location), CFG)


def alcohol_screening_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.alcohol_screening_export(_src(spark, location), CFG)


def contact_listing_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.contact_listing_export(_src(spark, location), CFG)


def allergies_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.allergies_export(_src(spark, location), CFG)


def ovc_visits_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.ovc_visits_export(_src(spark, location), CFG)


def adverse_events_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.adverse_events_export(_src(spark, location), CFG)


def otz_visits_export(spark: SparkSession, location: str) -> DataFrame:
    """Docket of the visits recorded by the adolescent programme."""
    src = _src(spark, location)
    return exports.otz_visits_export(delivery.adolescent_visits(src, CFG))


def all_sites_raw_export(spark: SparkSession, location: str) -> DataFrame:
    return delivery.all_sites_export(_src(spark, location), CFG)


def site_docket_delivery(spark: SparkSession, location: str) -> DataFrame:
    out = work_dir(spark, "dockets")
    return delivery.site_docket_delivery(_src(spark, location), CFG, out)


def monthly_reporting_run(spark: SparkSession, location: str) -> DataFrame:
    out = work_dir(spark, "monthly")
    return delivery.monthly_reporting_run(_src(spark, location), CFG, PERIOD, out)


# Incremental refresh -------------------------------------------------------------------

def changed_patients(spark: SparkSession, location: str) -> DataFrame:
    return refresh.changed_patients(_src(spark, location), refresh.DEFAULT_WATERMARK)


def extract_cohorts(spark: SparkSession, location: str) -> DataFrame:
    return refresh.extract_cohorts(_src(spark, location), refresh.DEFAULT_WATERMARK)


def stale_patients(spark: SparkSession, location: str) -> DataFrame:
    """Patients of a freshly written extract that are stale one month on."""
    src = _src(spark, location)
    table = refresh.patients_table(spark, work_dir(spark, "patients-extract"))
    refresh.refresh_patients(src, table, CFG, mode="build")
    return refresh.stale_patients(table.read(), refresh.next_month(CFG.run_ts.date()))


def patients_incremental_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Build the written extract as of the run before, then sync it to the sources."""
    src = _src(spark, location)
    table = refresh.patients_table(spark, work_dir(spark, "patients-extract"))
    refresh.refresh_patients(src.as_of(refresh.DEFAULT_WATERMARK), table, refresh.previous_run(CFG), mode="build")
    refresh.refresh_patients(src, table, CFG, mode="sync")
    return table.read()


def patients_streaming_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Consume every feed row as a stream and rebuild the affected patients per micro-batch."""
    src = _src(spark, location)
    root = work_dir(spark, "patients-stream")
    return streaming_refresh.run_to_completion(src, location, root, CFG)


# Findings, links and cohorts -----------------------------------------------

def visit_clinical_findings(spark: SparkSession, location: str) -> DataFrame:
    return clinical.visit_clinical_findings(_src(spark, location), CFG)


def tb_prevention_outcomes(spark: SparkSession, location: str) -> DataFrame:
    return forms.tb_prevention_outcomes(_src(spark, location), CFG)


def mother_baby_pairs_extract(spark: SparkSession, location: str) -> DataFrame:
    return mnch.mother_baby_pairs_extract(_src(spark, location), CFG)


def linked_registrations(spark: SparkSession, location: str) -> DataFrame:
    return registrations.linked_registrations(_src(spark, location))


def exit_and_mnch_cohorts(spark: SparkSession, location: str) -> DataFrame:
    return refresh.exit_and_mnch_cohorts(_src(spark, location), CFG)


def extracts_incremental_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Build every extract's table as of the run before, then bring them up to date."""
    src = _src(spark, location)
    root = work_dir(spark, "extract-tables")
    extract_tables.refresh_extracts(src.as_of(refresh.DEFAULT_WATERMARK), root, refresh.previous_run(CFG))
    return extract_tables.refresh_extracts(_src(spark, location), root, CFG)


# Care over time, and checks of the sources ---------------------------------

def care_interruptions(spark: SparkSession, location: str) -> DataFrame:
    return followup.care_interruptions(_src(spark, location))


def care_status_history(spark: SparkSession, location: str) -> DataFrame:
    return followup.care_status_history(_src(spark, location))


def viral_load_followup(spark: SparkSession, location: str) -> DataFrame:
    return followup.viral_load_followup(_src(spark, location), CFG)


def infant_hiv_outcomes(spark: SparkSession, location: str) -> DataFrame:
    return followup.infant_hiv_outcomes(_src(spark, location))


def source_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Sets faulty encounters and observations aside and returns their faults."""
    return quality.source_quarantine(_src(spark, location), work_dir(spark, "checked-sources"))


def site_docket_changes(spark: SparkSession, location: str) -> DataFrame:
    return docket_changes.site_docket_changes(_src(spark, location), CFG, work_dir(spark, "docket-changes"))
