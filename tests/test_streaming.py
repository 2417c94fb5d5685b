import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import analyses as A
from crashlens.sources.tables import SCHEMAS, open_tables
from crashlens.streaming import alerts, ingest, latest, running, weekly
from tests.oracle import duck_rows, normalized


def land(spark, rows, table, folder, parts=3):
    """Writes the rows as ``parts`` files that land one at a time; yields after each."""
    size = len(rows) // parts + 1
    for i in range(parts):
        spark.createDataFrame(rows[i * size:(i + 1) * size], SCHEMAS[table]).write.parquet(f"{folder}/part{i}")
        yield i


@pytest.fixture(scope="module")
def small(spark, data_root):
    d = f"{data_root}/sf0.001"
    return d, open_tables(spark, d)


def test_ingest_is_exactly_once_across_restarts(spark, small, scratch_dir):
    d, t = small
    rows = t["primary_person"].collect()
    for _ in land(spark, rows, "primary_person", f"{scratch_dir}/in"):
        got = ingest.ingest_records(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = ingest.ingest_records(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert normalized(got.collect()) == normalized(rows)


def test_distinct_ingest_drops_late_repeats(spark, small, scratch_dir):
    d, t = small
    rows = t["primary_person"].collect()
    # The first rows arrive again in the last file, after two restarts.
    rows = rows + rows[:50]
    for _ in land(spark, rows, "primary_person", f"{scratch_dir}/in"):
        got = ingest.ingest_distinct_records(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert normalized(got.collect()) == normalized(t["primary_person"].distinct().collect())


def test_latest_reports_any_arrival_order(spark, small, scratch_dir):
    d, t = small
    rows = sorted(t["crash_reports"].collect(), key=lambda r: -r.VERSION_NBR)  # newest versions first
    for _ in land(spark, rows, "crash_reports", f"{scratch_dir}/in"):
        got = latest.stream_crash_reports(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/cur", f"{scratch_dir}/ck")
    assert normalized(got.collect()) == normalized(jobs.latest_crash_reports(spark, d).collect())


def test_running_counts_equal_batch_answers(spark, small, scratch_dir):
    d, t = small
    persons = t["primary_person"].collect()
    for _ in land(spark, persons, "primary_person", f"{scratch_dir}/p"):
        # Compacting after every batch, or every second one, must not change answers.
        mf = running.running_multi_fatality_crashes(spark, f"{scratch_dir}/p/*", f"{scratch_dir}/s1",
                                                    compact_every=1)
        st = running.running_non_female_state_counts(spark, f"{scratch_dir}/p/*", f"{scratch_dir}/s2",
                                                     compact_every=2)
        az = running.running_alcohol_zip_counts(spark, f"{scratch_dir}/p/*", t, f"{scratch_dir}/s3")
        fm = running.running_fatal_no_airbag_makes(spark, f"{scratch_dir}/p/*", t, f"{scratch_dir}/s4")
    assert mf.collect() == A.multi_fatality_crashes(t).collect()
    assert normalized(st.collect()) == normalized(A.non_female_state_counts(t).collect())
    assert normalized(az.collect()) == normalized(A.alcohol_zip_counts(t).collect())
    assert normalized(fm.collect()) == normalized(A.fatal_no_airbag_makes(t, k=10_000).collect())
    for _ in land(spark, t["charges"].collect(), "charges", f"{scratch_dir}/c"):
        sp = running.running_speeding_makes(spark, f"{scratch_dir}/c/*", t, f"{scratch_dir}/s5")
    assert normalized(sp.collect()) == normalized(A.speeding_make_counts(t).collect())


def test_hit_and_run_matches_when_one_side_is_late(spark, small, scratch_dir):
    d, t = small
    list(land(spark, t["primary_person"].collect(), "primary_person", f"{scratch_dir}/p", parts=2))
    got = running.running_hit_and_run_units(spark, f"{scratch_dir}/u/*", f"{scratch_dir}/p/*", f"{scratch_dir}/s")
    assert got.first().value == 0
    for _ in land(spark, t["units"].collect(), "units", f"{scratch_dir}/u", parts=2):
        got = running.running_hit_and_run_units(spark, f"{scratch_dir}/u/*", f"{scratch_dir}/p/*",
                                                f"{scratch_dir}/s", compact_every=2)
    assert got.collect() == A.licensed_hit_and_run_units(t).collect()


def brute_weekly(rows, lateness=dt.timedelta(days=14)):
    """The weekly count by its definition, row by row in arrival order."""
    rows = [r for r in rows if r[1] == 1 and r[2] is not None]
    kept = {}
    for cid, _, ts, rep in rows:
        earlier = [r[2] for r in rows if r[3] < rep]
        if earlier and ts < max(earlier) - lateness:
            continue
        day = ts.date()
        monday = day - dt.timedelta(days=day.weekday())
        kept.setdefault(dt.datetime(monday.year, monday.month, monday.day), set()).add(cid)
    return sorted((w, len(c)) for w, c in kept.items())


def test_weekly_watermark_matches_definition(spark, small, scratch_dir):
    d, t = small
    raw = duck_rows("SELECT CRASH_ID, VERSION_NBR, timezone('UTC', CRASH_TS), timezone('UTC', REPORTED_AT) "
                    "FROM crash_reports", d)
    want = brute_weekly(raw)
    reports = t["crash_reports"]
    lo, hi = reports.agg(F.min(F.unix_micros("REPORTED_AT")), F.max(F.unix_micros("REPORTED_AT"))).first()
    step = (hi - lo) // 4 + 1
    span = F.floor((F.unix_micros("REPORTED_AT") - F.lit(lo)) / F.lit(step))
    for i in range(4):
        reports.where(span == i).write.parquet(f"{scratch_dir}/in/part{i}")
        got = weekly.weekly_first_reports(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/state")
    got = sorted((r.week, r.crashes) for r in got.collect())
    assert got == want
    # Rerunning with nothing new changes nothing.
    again = weekly.weekly_first_reports(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/state")
    assert sorted((r.week, r.crashes) for r in again.collect()) == want


@pytest.mark.parametrize("cuts", [[4], [1, 4], [1, 2, 3, 4], [3, 4]])
def test_reports_of_one_arrival_time_may_come_apart(spark, scratch_dir, cuts):
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # (crash day, arrival day): the second and third report arrive together.
    times = [(50, 51), (200, 201), (45, 201), (60, 202)]
    names = SCHEMAS["crash_reports"].fieldNames()
    rows = []
    for i, (crash, arrival) in enumerate(times):
        known = {"CRASH_ID": i, "VERSION_NBR": 1, "CRASH_TS": day + dt.timedelta(days=crash), "REPORTED_AT": day + dt.timedelta(days=arrival)}
        rows.append(tuple(known.get(n) for n in names))
    for low, high in zip([0, *cuts], cuts):
        spark.createDataFrame(rows[low:high], SCHEMAS["crash_reports"]).write.parquet(f"{scratch_dir}/in/part{low}")
        got = weekly.weekly_first_reports(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/state")
    # Only the last report is over 14 days older than one that arrived before it.
    assert sum(r.crashes for r in got.collect()) == 3


def test_continuous_trigger_returns_a_running_query(spark, small, scratch_dir):
    d, t = small
    rows = t["primary_person"].collect()
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], SCHEMAS["primary_person"]).write.parquet(f"{scratch_dir}/in/a")
    query = running.running_non_female_state_counts(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/s",
                                                    trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        spark.createDataFrame(rows[half:], SCHEMAS["primary_person"]).write.parquet(f"{scratch_dir}/in/b")
        query.processAllAvailable()
    finally:
        query.stop()
    got = running.current_result(spark, f"{scratch_dir}/s", ["DRVR_LIC_STATE_ID"],
                                 A.non_female_state_counts(t).schema)
    assert normalized(got.collect()) == normalized(A.non_female_state_counts(t).collect())


@pytest.mark.parametrize("capacity", [2000, 15])
def test_streaming_heavy_hitters_keep_their_bound(spark, small, scratch_dir, capacity):
    from crashlens.streaming.sketches import read_summary, running_top_alcohol_zips
    d, t = small
    exact = {r.DRVR_ZIP: r["count"] for r in A.alcohol_zip_counts(t).collect()}
    n = sum(exact.values())
    fifth = sorted(exact.values(), reverse=True)[4]
    for _ in land(spark, t["primary_person"].collect(), "primary_person", f"{scratch_dir}/p"):
        top = running_top_alcohol_zips(spark, f"{scratch_dir}/p/*", t, f"{scratch_dir}/s", capacity=capacity)
    summary = read_summary(spark, f"{scratch_dir}/s/summary", "DRVR_ZIP").collect()
    assert len(summary) <= capacity
    for r in summary:
        assert exact[r.DRVR_ZIP] - n / (capacity + 1) <= r.count_est <= exact[r.DRVR_ZIP]
    # Every ZIP heavier than the error bound survives in the summary.
    kept = {r.DRVR_ZIP for r in summary}
    assert {z for z, c in exact.items() if c > n / (capacity + 1)} <= kept
    got = top.collect()
    assert len(got) == min(5, len(exact))
    for r in got:
        assert exact[r.DRVR_ZIP] >= fifth - 2 * n / (capacity + 1)


def test_weekly_watermark_in_one_large_batch(spark, small, scratch_dir):
    d, t = small
    raw = duck_rows("SELECT CRASH_ID, VERSION_NBR, timezone('UTC', CRASH_TS), timezone('UTC', REPORTED_AT) "
                    "FROM crash_reports", d)
    reports = t["crash_reports"]
    lo, hi = reports.agg(F.min(F.unix_micros("REPORTED_AT")), F.max(F.unix_micros("REPORTED_AT"))).first()
    step = (hi - lo) // 4 + 1
    span = F.floor((F.unix_micros("REPORTED_AT") - F.lit(lo)) / F.lit(step))
    for i in range(4):  # everything lands before the stream starts
        reports.where(span == i).write.parquet(f"{scratch_dir}/in/part{i}")
    got = weekly.weekly_first_reports(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/state")
    assert sorted((r.week, r.crashes) for r in got.collect()) == brute_weekly(raw)


@pytest.mark.parametrize("reports_first", [True, False])
def test_one_alert_per_fatal_crash_in_any_order(spark, small, scratch_dir, reports_first):
    d, t = small
    persons, reports = t["primary_person"].collect(), t["crash_reports"].collect()
    persons, reports = persons + persons[:300], reports + reports[:300]  # repeats arrive after the alert
    landings = [land(spark, persons, "primary_person", f"{scratch_dir}/p"), land(spark, reports, "crash_reports", f"{scratch_dir}/r", parts=2)]
    seen = []
    for landing in reversed(landings) if reports_first else landings:
        for _ in landing:
            got = alerts.fatal_crash_alerts(spark, f"{scratch_dir}/p/*", f"{scratch_dir}/r/*", f"{scratch_dir}/s").collect()
            assert set(seen) <= set(got)  # an alert is never taken back or changed
            seen = got
    counties = {}
    for r in reports:
        counties.setdefault(r.CRASH_ID, set()).add(r.CNTY_ID)
    fatal = {p.CRASH_ID for p in persons if p.PRSN_INJRY_SEV_ID == "KILLED"} & set(counties)
    assert fatal and sorted(r.CRASH_ID for r in seen) == sorted(fatal) and all(r.CNTY_ID in counties[r.CRASH_ID] for r in seen)
    assert sorted(alerts.fatal_crash_alerts(spark, f"{scratch_dir}/p/*", f"{scratch_dir}/r/*", f"{scratch_dir}/s").collect()) == sorted(seen)
