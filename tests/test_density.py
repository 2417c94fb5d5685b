"""Dense areas of crashes against a comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from crashlens import jobs
from crashlens.plans import density
from crashlens.plans.density import crash_density_clusters
from tests.test_edge_cases import frame


def plain_clusters(rows, within_km=1.0, least=4):
    """(crash, cluster, is core) from the distances of all pairs; ``rows`` are (crash, version, latitude, longitude)."""
    current = {}
    for crash, version, lat, lon in rows:
        if crash not in current or version > current[crash][0]:
            current[crash] = version, lat, lon
    kept = sorted((c, lat, lon) for c, (_, lat, lon) in current.items()
                  if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180 and (lat, lon) != (0, 0))
    ids, lat, lon = [k[0] for k in kept], *np.radians(np.array([k[1:] for k in kept]).reshape(-1, 2)).T
    near = []
    for i in range(len(ids)):
        half = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        near.append(np.flatnonzero(2 * 6371 * np.arcsin(np.sqrt(np.minimum(half, 1))) <= within_km).tolist())
    core = [len(n) >= least for n in near]
    cluster = {}
    for i in range(len(ids)):  # in order of id, so the first core crash reached names the cluster
        open_ = [i] if core[i] and i not in cluster else []
        while open_:
            j = open_.pop()
            if j not in cluster:
                cluster[j] = ids[i]
                open_ += [k for k in near[j] if core[k] and k not in cluster]
    border = {i: min(cluster[k] for k in near[i] if core[k]) for i in range(len(ids)) if not core[i] and any(core[k] for k in near[i])}
    return sorted([(ids[i], c, True) for i, c in cluster.items()] + [(ids[i], c, False) for i, c in border.items()])


def test_areas_of_any_shape(spark):
    r = np.random.default_rng(1)
    places = [(31 + km / 111.2, -94.0 + r.normal(0, .001)) for km in np.arange(0, 12, .3)]  # a road
    places += [(40 + r.normal(0, .006), -100 + r.normal(0, .006)) for _ in range(150)]  # a town with its outskirts
    places += [(10.0, 180 - i * .003) for i in range(3)] + [(10.0, -180 + i * .003) for i in range(3)]  # across the 180th meridian
    places += [(89.9995, lon) for lon in range(-180, 180, 60)] + [(50.0, 5.0)] * 300 + [(50.0, 5.0 + .0130)]
    places += [(20 + r.uniform(0, .2), 20 + r.uniform(0, .2)) for _ in range(300)]  # about as dense as it takes
    places += [(None, 5.0), (float("nan"), 5.0), (0.0, 0.0), (91.0, 5.0), (50.0, None)]
    order = r.permutation(len(places)).tolist()
    rows = [(i, 2, *(x if x is None else float(x) for x in places[at])) for i, at in enumerate(order)] + [(i, 1, 50.0, 5.0) for i in range(0, 400, 7)]
    rows += rows[:20]
    reports = frame(spark, "crash_reports", [dict(zip(("CRASH_ID", "VERSION_NBR", "LATITUDE", "LONGITUDE"), row)) for row in rows])
    wanted = plain_clusters(rows)
    assert len({c for _, c, _ in wanted}) > 5 and sum(not is_core for *_, is_core in wanted) > 10
    assert sorted(map(tuple, crash_density_clusters({"crash_reports": reports}).collect())) == wanted
    assert crash_density_clusters({"crash_reports": reports.limit(0)}).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_areas_of_the_tables(spark, data_root, size):
    reports = spark.read.parquet(f"{data_root}/{size}/crash_reports.parquet").select("CRASH_ID", "VERSION_NBR", "LATITUDE", "LONGITUDE").collect()
    assert sorted(map(tuple, jobs.crash_density_clusters(spark, f"{data_root}/{size}").collect())) == plain_clusters(map(tuple, reports))


def test_comparisons_grow_with_the_crashes_not_their_square(monkeypatch):
    """Two dense towns whose nearest crashes are just over a kilometre apart."""
    compared, squared = [], density._squared
    monkeypatch.setattr(density, "_squared", lambda a, b: compared.append(squared(a, b)) or compared[-1])
    totals = []
    for n in (3000, 30000):
        r = np.random.default_rng(4)
        lat, lon = 30 + r.uniform(0, .004, n), -95 + r.uniform(0, .004, n) + np.where(np.arange(n) % 2, .0145, 0)
        places = pa.table({"lat": lat, "lon": lon, "n": np.ones(n, np.int64), "first_id": np.arange(n), "own": np.ones(n, bool)})
        a, b = np.radians([30.002, -94.991])
        for side, value in zip("xyz", (np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a))):
            places = places.append_column(side, pa.array(np.full(n, int(np.floor(value * 6371 / density.BLOCK)))))
        compared.clear()
        found = density._clusters(places, 1.0, 4)
        assert set(zip((found["first_id"].to_numpy() % 2).tolist(), found["label"].to_pylist())) == {(0, 0), (1, 1)} and len(found) == n
        totals.append(sum(c.size for c in compared))
    assert totals[1] < 20 * totals[0] + 30000
