import pytest

from crashlens import jobs
from crashlens.plans import analyses as A
from tests.oracle import assert_same

CASES = [
    (jobs.multi_fatality_crashes, A.MULTI_FATALITY_CRASHES_SQL),
    (jobs.motorcycle_units, A.MOTORCYCLE_UNITS_SQL),
    (jobs.fatal_no_airbag_makes, A.FATAL_NO_AIRBAG_MAKES_SQL),
    (jobs.licensed_hit_and_run_units, A.LICENSED_HIT_AND_RUN_UNITS_SQL),
    (jobs.top_non_female_state, A.TOP_NON_FEMALE_STATE_SQL),
    (jobs.casualty_ranked_makes, A.CASUALTY_RANKED_MAKES_SQL),
    (jobs.top_ethnicity_by_body_style, A.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    (jobs.alcohol_driver_zips, A.ALCOHOL_DRIVER_ZIPS_SQL),
    (jobs.insured_severe_damage_pairs, A.INSURED_SEVERE_DAMAGE_PAIRS_SQL),
    (jobs.speeding_makes, A.SPEEDING_MAKES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_analysis_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)
