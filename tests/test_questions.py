import pytest

from crashlens import jobs
from crashlens.plans import crashes as C
from crashlens.plans import quality as DQ
from crashlens.plans import questions as Q
from crashlens.sources.tables import SCHEMAS
from tests.oracle import assert_same

CASES = [
    (jobs.casualty_makes_ranked, Q.CASUALTY_MAKES_RANKED_SQL),
    (jobs.ethnicity_mix_by_body_style, Q.ETHNICITY_MIX_BY_BODY_STYLE_SQL),
    (jobs.multi_fatality_crashes_by_gender, Q.MULTI_FATALITY_CRASHES_BY_GENDER_SQL),
    (jobs.frequent_colors_and_plate_states, Q.FREQUENT_COLORS_AND_PLATE_STATES_SQL),
    (jobs.alcohol_crash_zips, Q.ALCOHOL_CRASH_ZIPS_SQL),
    (jobs.charged_motorcycle_units, Q.CHARGED_MOTORCYCLE_UNITS_SQL),
    (jobs.no_female_crash_states, Q.NO_FEMALE_CRASH_STATES_SQL),
    (jobs.distinct_insured_severe_crashes, Q.DISTINCT_INSURED_SEVERE_CRASHES_SQL),
    (jobs.charged_vehicle_speeding_makes, Q.CHARGED_VEHICLE_SPEEDING_MAKES_SQL),
    (jobs.fatal_crash_vehicle_makes, Q.FATAL_CRASH_VEHICLE_MAKES_SQL),
    (jobs.latest_crash_reports, C.LATEST_CRASH_REPORTS_SQL),
    (jobs.fatalities_by_month, C.FATALITIES_BY_MONTH_SQL),
    (jobs.report_delay_by_month, C.REPORT_DELAY_BY_MONTH_SQL),
    (jobs.county_year_casualties, C.COUNTY_YEAR_CASUALTIES_SQL),
    (jobs.alcohol_fatalities_by_month, C.ALCOHOL_FATALITIES_BY_MONTH_SQL),
    (jobs.crash_summary, C.CRASH_SUMMARY_SQL),
    (jobs.licence_conditions_by_unit, C.LICENCE_CONDITIONS_BY_UNIT_SQL),
    (jobs.person_vehicle_facts, C.PERSON_VEHICLE_FACTS_SQL),
    (jobs.repeat_vehicles, C.REPEAT_VEHICLES_SQL),
    (jobs.distinct_persons, DQ.DISTINCT_PERSONS_SQL),
    (jobs.units_key_conflicts, DQ.UNITS_KEY_CONFLICTS_SQL),
    (jobs.orphan_persons, DQ.ORPHAN_PERSONS_SQL),
    (jobs.unit_label_counts, DQ.UNIT_LABEL_COUNTS_SQL),
    (jobs.missing_value_profile, DQ.missing_value_profile_sql(SCHEMAS)),
    (jobs.fill_missing_makes, DQ.FILL_MISSING_MAKES_SQL),
    (jobs.quarantine_crash_reports, DQ.QUARANTINE_CRASH_REPORTS_SQL),
    (jobs.speeding_charges_by_county, C.SPEEDING_CHARGES_BY_COUNTY_SQL),
    (jobs.light_weather_fatality_rates, C.LIGHT_WEATHER_FATALITY_RATES_SQL),
    (jobs.unit_death_count_agreement, C.UNIT_DEATH_COUNT_AGREEMENT_SQL),
    (jobs.late_report_revisions, C.LATE_REPORT_REVISIONS_SQL),
    (jobs.county_speed_limit_fatality_rates, C.COUNTY_SPEED_LIMIT_FATALITY_RATES_SQL),
    (jobs.repeat_vehicle_hit_and_run_rate, C.REPEAT_VEHICLE_HIT_AND_RUN_RATE_SQL),
    (jobs.zip_alcohol_trend, C.ZIP_ALCOHOL_TREND_SQL),
    (jobs.night_alcohol_share_by_county, C.NIGHT_ALCOHOL_SHARE_BY_COUNTY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_question_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)
