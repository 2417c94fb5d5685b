"""Bursts of crashes against a search of each county's sorted crash times."""

import datetime as dt

import numpy as np
import pytest

from crashlens.sources.tables import SCHEMAS
from crashlens.streaming.bursts import crash_bursts


def plain_bursts(rows):
    times = {}
    for crash, version, county, at, reported in rows:
        if version == 1 and None not in (county, at) and dt.timedelta(0) <= reported - at <= dt.timedelta(days=30):
            times.setdefault(county, {})[crash] = at
    found = []
    for county, crashes in times.items():
        run = []
        for at in [*sorted(crashes.values()), dt.datetime.max.replace(tzinfo=dt.timezone.utc)]:
            if run and at - run[-1] > dt.timedelta(hours=1):
                found += [(county, run[0], run[-1], len(run))] if len(run) > 2 else []
                run = []
            run.append(at)
    return sorted(found)


@pytest.mark.parametrize("parts", [1, 4])
def test_bursts_however_reports_are_cut(spark, scratch_dir, parts):
    r = np.random.default_rng(5)
    start, rows = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), []
    for crash in range(900):
        at = start + dt.timedelta(minutes=int(r.integers(0, 120)) * 1440 + int(r.integers(0, 300)), seconds=7)
        rows.append((crash, int(r.integers(1, 8) == 1) + 1, None if crash % 50 == 0 else int(r.integers(1, 4)), None if crash % 70 == 0 else at,
                     at + dt.timedelta(minutes=int(r.integers(-2, 33 * 1440)))))
    rows = sorted(rows + rows[:90], key=lambda row: row[4])
    names = ("CRASH_ID", "VERSION_NBR", "CNTY_ID", "CRASH_TS", "REPORTED_AT")
    full = [tuple(dict(zip(names, row)).get(n) for n in SCHEMAS["crash_reports"].fieldNames()) for row in rows]
    for i in range(parts):
        part = full[len(full) * i // parts:len(full) * (i + 1) // parts]
        spark.createDataFrame(part, SCHEMAS["crash_reports"]).write.parquet(f"{scratch_dir}/in/part{i}")
        crash_bursts(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/state")
    found = crash_bursts(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/state", ended=True).collect()
    wanted = [(c, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for c, a, b, n in plain_bursts(rows)]
    assert len(wanted) > 20 and sorted((x.CNTY_ID, x.first_crash, x.last_crash, x.crashes) for x in found) == wanted
