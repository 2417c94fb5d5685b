"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding one ``<table>.parquet`` per crash table.
Each job opens the tables lazily and returns the plan of its answer; the
caller decides whether to show, collect or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import analyses as A
from crashlens.plans import conditions
from crashlens.plans import counties as N
from crashlens.plans import crashes as C
from crashlens.plans import curated, density
from crashlens.plans import estimates as E
from crashlens.plans import models as M
from crashlens.plans import patterns as P
from crashlens.plans import quality as DQ
from crashlens.plans import questions as Q
from crashlens.plans import report as R
from crashlens.plans import streets as S
from crashlens.plans import yearbook as Y
from crashlens.sources.tables import REPORT_TABLES, open_tables, read_table
from crashlens.sources.workspace import job_dir


def _runs(plan):
    """Gives a job the docstring of the plan it runs."""
    def mark(job):
        job.__doc__ = plan.__doc__
        return job
    return mark


@_runs(A.multi_fatality_crashes)
def multi_fatality_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.multi_fatality_crashes(open_tables(spark, tables_dir))


@_runs(A.motorcycle_units)
def motorcycle_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.motorcycle_units(open_tables(spark, tables_dir))


@_runs(A.fatal_no_airbag_makes)
def fatal_no_airbag_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fatal_no_airbag_makes(open_tables(spark, tables_dir))


@_runs(A.licensed_hit_and_run_units)
def licensed_hit_and_run_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.licensed_hit_and_run_units(open_tables(spark, tables_dir))


@_runs(A.top_non_female_state)
def top_non_female_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_non_female_state(open_tables(spark, tables_dir))


@_runs(A.casualty_ranked_makes)
def casualty_ranked_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.casualty_ranked_makes(open_tables(spark, tables_dir))


@_runs(A.top_ethnicity_by_body_style)
def top_ethnicity_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_ethnicity_by_body_style(open_tables(spark, tables_dir))


@_runs(A.alcohol_driver_zips)
def alcohol_driver_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.alcohol_driver_zips(open_tables(spark, tables_dir))


@_runs(A.insured_severe_damage_pairs)
def insured_severe_damage_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.insured_severe_damage_pairs(open_tables(spark, tables_dir))


@_runs(A.speeding_makes)
def speeding_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.speeding_makes(open_tables(spark, tables_dir))


# ---------------------------------------------------------------- questions as worded, generalisations

@_runs(Q.casualty_makes_ranked)
def casualty_makes_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.casualty_makes_ranked(open_tables(spark, tables_dir))


@_runs(Q.ethnicity_mix_by_body_style)
def ethnicity_mix_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.ethnicity_mix_by_body_style(open_tables(spark, tables_dir))


@_runs(Q.multi_fatality_crashes_by_gender)
def multi_fatality_crashes_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.multi_fatality_crashes_by_gender(open_tables(spark, tables_dir))


@_runs(Q.frequent_colors_and_plate_states)
def frequent_colors_and_plate_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.frequent_colors_and_plate_states(open_tables(spark, tables_dir))


@_runs(Q.alcohol_crash_zips)
def alcohol_crash_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.alcohol_crash_zips(open_tables(spark, tables_dir))


@_runs(Q.charged_motorcycle_units)
def charged_motorcycle_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.charged_motorcycle_units(open_tables(spark, tables_dir))


@_runs(Q.no_female_crash_states)
def no_female_crash_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.no_female_crash_states(open_tables(spark, tables_dir))


@_runs(Q.distinct_insured_severe_crashes)
def distinct_insured_severe_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.distinct_insured_severe_crashes(open_tables(spark, tables_dir))


@_runs(Q.charged_vehicle_speeding_makes)
def charged_vehicle_speeding_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.charged_vehicle_speeding_makes(open_tables(spark, tables_dir))


@_runs(Q.fatal_crash_vehicle_makes)
def fatal_crash_vehicle_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.fatal_crash_vehicle_makes(open_tables(spark, tables_dir))


# ---------------------------------------------------------------- crash tables and rollups

def latest_crash_reports(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upserts all crash reports into the current crash table at ``store_dir/current`` and
    returns that table.  Without ``store_dir`` the table is a new one in the shared folder."""
    current = f"{store_dir or job_dir(spark, 'latest_crash_reports')}/current"
    curated.apply_crash_reports(read_table(spark, tables_dir, "crash_reports"), current)
    return curated.read_current_crashes(spark, current)


def quarantine_crash_reports(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Validates all crash reports: failures go to the table ``store_dir/quarantine``, passing
    rows into the current crash table ``store_dir/current``; returns each row with its reason.
    Without ``store_dir`` both tables are new ones in the shared folder."""
    base = store_dir or job_dir(spark, "quarantine_crash_reports")
    return curated.quarantine_crash_reports(read_table(spark, tables_dir, "crash_reports"),
                                            f"{base}/current", f"{base}/quarantine")


@_runs(C.fatalities_by_month)
def fatalities_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.fatalities_by_month(open_tables(spark, tables_dir))


@_runs(C.report_delay_by_month)
def report_delay_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.report_delay_by_month(open_tables(spark, tables_dir))


@_runs(C.county_year_casualties)
def county_year_casualties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.county_year_casualties(open_tables(spark, tables_dir))


@_runs(C.alcohol_fatalities_by_month)
def alcohol_fatalities_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.alcohol_fatalities_by_month(open_tables(spark, tables_dir))


@_runs(C.crash_summary)
def crash_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.crash_summary(open_tables(spark, tables_dir))


@_runs(C.licence_conditions_by_unit)
def licence_conditions_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.licence_conditions_by_unit(open_tables(spark, tables_dir))


def person_vehicle_facts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Writes the person-vehicle pairs as the table ``store_dir/facts``, replacing an earlier one,
    and returns it.  Without ``store_dir`` the table is a new one in the shared folder."""
    facts = C.person_vehicle_facts(open_tables(spark, tables_dir))
    base = store_dir or job_dir(spark, "person_vehicle_facts")
    return curated.write_person_vehicle_facts(facts, f"{base}/facts")


@_runs(C.repeat_vehicles)
def repeat_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.repeat_vehicles(open_tables(spark, tables_dir))


# ---------------------------------------------------------------- data quality

def distinct_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles the extracts as stored, every column included."""
    return DQ.distinct_persons(open_tables(spark, tables_dir, as_stored=True))


def units_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles the extracts as stored, every column included."""
    return DQ.units_key_conflicts(open_tables(spark, tables_dir, as_stored=True))


@_runs(DQ.orphan_persons)
def orphan_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DQ.orphan_persons(open_tables(spark, tables_dir))


def unit_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles the extracts as stored, every column included."""
    return DQ.unit_label_counts(open_tables(spark, tables_dir, as_stored=True))


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles the extracts as stored, every column included."""
    return DQ.missing_value_profile(open_tables(spark, tables_dir, as_stored=True))


@_runs(DQ.fill_missing_makes)
def fill_missing_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DQ.fill_missing_makes(open_tables(spark, tables_dir))


# ---------------------------------------------------------------- estimates and the vehicle graph

@_runs(E.approx_distinct_crashes_by_plate_state)
def approx_distinct_crashes_by_plate_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_distinct_crashes_by_plate_state(open_tables(spark, tables_dir))


@_runs(E.approx_distinct_vehicles_by_make)
def approx_distinct_vehicles_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_distinct_vehicles_by_make(open_tables(spark, tables_dir))


@_runs(E.approx_age_quartiles_by_severity)
def approx_age_quartiles_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_age_quartiles_by_severity(open_tables(spark, tables_dir))


@_runs(E.approx_top_alcohol_zips)
def approx_top_alcohol_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_top_alcohol_zips(open_tables(spark, tables_dir))


@_runs(E.vehicle_crash_components)
def vehicle_crash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.vehicle_crash_components(open_tables(spark, tables_dir))


# ---------------------------------------------------------------- the report and its outputs

def crash_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all ten analyses, writing the six table answers and the answer sheet as
    CSV under the shared folder; returns the answer sheet as written."""
    out_dir = job_dir(spark, "crash_report")
    return R.run_report(open_tables(spark, tables_dir, REPORT_TABLES), out_dir, "all")


def crash_report_selected(spark: SparkSession, tables_dir: str, selection: str = "9,2,6,2") -> DataFrame:
    """Runs only the selected analyses; returns the answer sheet of the selected
    scalar analyses (empty when none is selected)."""
    numbers = R.parse_selection(selection)
    out_dir = job_dir(spark, "crash_report_selected")
    sheet = R.run_report(open_tables(spark, tables_dir, REPORT_TABLES), out_dir, numbers)
    if sheet is None:
        return spark.createDataFrame([], "analysis_no int, description string, value bigint")
    return sheet


def write_answer_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the top-ethnicity answer as CSV under the shared folder and returns it
    as read back."""
    answer = A.top_ethnicity_by_body_style(open_tables(spark, tables_dir))
    path = f"{job_dir(spark, 'write_answer_csv')}/analysis_7"
    return R.write_answer_csv(answer, path, R.ANSWER_SCHEMAS[7])


@_runs(R.clean_crash_report)
def clean_crash_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.clean_crash_report(open_tables(spark, tables_dir))


# ---------------------------------------------------------------- models

@_runs(M.fatality_risk_model)
def fatality_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.fatality_risk_model(open_tables(spark, tables_dir))


@_runs(M.unit_injury_count_model)
def unit_injury_count_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.unit_injury_count_model(open_tables(spark, tables_dir))


@_runs(M.zip_risk_clusters)
def zip_risk_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.zip_risk_clusters(open_tables(spark, tables_dir))


# ---------------------------------------------------------------- further crash questions

@_runs(C.speeding_charges_by_county)
def speeding_charges_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.speeding_charges_by_county(open_tables(spark, tables_dir))


@_runs(C.light_weather_fatality_rates)
def light_weather_fatality_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.light_weather_fatality_rates(open_tables(spark, tables_dir))


@_runs(C.unit_death_count_agreement)
def unit_death_count_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.unit_death_count_agreement(open_tables(spark, tables_dir))


@_runs(C.late_report_revisions)
def late_report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.late_report_revisions(open_tables(spark, tables_dir))


@_runs(C.county_speed_limit_fatality_rates)
def county_speed_limit_fatality_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.county_speed_limit_fatality_rates(open_tables(spark, tables_dir))


@_runs(C.repeat_vehicle_hit_and_run_rate)
def repeat_vehicle_hit_and_run_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.repeat_vehicle_hit_and_run_rate(open_tables(spark, tables_dir))


@_runs(C.zip_alcohol_trend)
def zip_alcohol_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.zip_alcohol_trend(open_tables(spark, tables_dir))


@_runs(C.night_alcohol_share_by_county)
def night_alcohol_share_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.night_alcohol_share_by_county(open_tables(spark, tables_dir))


# ---------------------------------------------------------------- patterns across crashes

@_runs(P.crash_hotspots)
def crash_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.crash_hotspots(open_tables(spark, tables_dir))


@_runs(P.secondary_crashes)
def secondary_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.secondary_crashes(open_tables(spark, tables_dir))


@_runs(P.factor_pair_fatality)
def factor_pair_fatality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.factor_pair_fatality(open_tables(spark, tables_dir))


@_runs(P.crash_report_by_year)
def crash_report_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.crash_report_by_year(open_tables(spark, tables_dir))


@_runs(P.public_person_release)
def public_person_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.public_person_release(open_tables(spark, tables_dir))


@_runs(P.unit_person_count_outliers)
def unit_person_count_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.unit_person_count_outliers(open_tables(spark, tables_dir), read_table(spark, tables_dir, "vehicle_registry"))


def crash_report_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Writes the periods in which each report version was current as the table
    ``store_dir/history``, replacing an earlier one, and returns it.  Read it as of a
    moment with :func:`crashlens.plans.patterns.reports_as_of`.  Without ``store_dir``
    the table is a new one in the shared folder."""
    history = P.crash_report_history(open_tables(spark, tables_dir))
    path = f"{store_dir or job_dir(spark, 'crash_report_history')}/history"
    history.write.mode("overwrite").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def publish_tables_by_year(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stores the crash tables by crash year below ``store_dir``, replacing earlier output, and
    returns the stored rows per table and year.  Without ``store_dir`` they go to the shared folder."""
    return curated.publish_by_year(open_tables(spark, tables_dir), store_dir or job_dir(spark, "publish_tables_by_year"))


# ---------------------------------------------------------------- counties over time, yearbook

@_runs(N.county_crash_forecast)
def county_crash_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.county_crash_forecast(open_tables(spark, tables_dir))


@_runs(N.county_change_points)
def county_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.county_change_points(open_tables(spark, tables_dir))


@_runs(Y.casualty_cube)
def casualty_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Y.casualty_cube(open_tables(spark, tables_dir))


@_runs(Y.severity_by_speed_limit)
def severity_by_speed_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Y.severity_by_speed_limit(open_tables(spark, tables_dir))


@_runs(Y.driver_age_charge_rates)
def driver_age_charge_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Y.driver_age_charge_rates(open_tables(spark, tables_dir))


@_runs(S.street_name_variants)
def street_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.street_name_variants(open_tables(spark, tables_dir))


@_runs(density.crash_density_clusters)
def crash_density_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return density.crash_density_clusters(open_tables(spark, tables_dir))


@_runs(conditions.condition_sets_fatality)
def condition_sets_fatality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conditions.condition_sets_fatality(open_tables(spark, tables_dir))
