"""Connected areas of any shape where crashes lie densely (DBSCAN).

Space is cut into blocks, 16 times as wide as the distance at which crashes are near.  Each is searched along with the
positions just outside it, so that it also knows which of those are core.  Clusters of neighbouring blocks are one if they have a core position in common.

Within a block, cubes are so small that all positions in one are near each other.  A cube's core positions therefore
belong to one cluster, and a cube with enough crashes needs no search at all.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.graph import connected_components
from crashlens.operators.versions import latest_by_version
from crashlens.sources.workspace import stored

Tables = Mapping[str, DataFrame]

EARTH_KM = 6371.0
BLOCK = 16  # edge of a block, in units of the distance at which crashes are near
ROWS = 50_000  # positions searched at a time; a block with more is searched alone
PAIRS = 1 << 20  # of positions compared at a time
FEW = 1 << 10  # pairs of positions that are compared without a look at their bounds
# Half of a cube's neighbours within two steps; the other half are those that have it as a neighbour.
_STEPS = np.array([(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3) if (i, j, k) > (0, 0, 0)])
_PLACES = np.array([1 << 12, 1 << 6, 1])  # of a cube's three numbers in its key; a block and its surroundings have under 64 cubes a side


def crash_density_clusters(t: Tables, within_km: float = 1.0, least: int = 4) -> DataFrame:
    """Crashes in dense areas, with the area's smallest core crash as ``cluster_id``.

    A crash is core if at least ``least`` crashes, itself included, lie within ``within_km``.  One that isn't core but
    near a core crash belongs to that one's cluster, the smallest if there are several.  Positions are those of the
    current reports; missing ones, those outside the map and exactly (0, 0) are left out.
    """
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    reports = latest_by_version(t["crash_reports"].select("CRASH_ID", "VERSION_NBR", "LATITUDE", "LONGITUDE"), ["CRASH_ID"], "VERSION_NBR")
    crashes = stored(reports.where(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))).select(
        "CRASH_ID", (lat + 0.0).alias("lat"), (lon + 0.0).alias("lon")), "density")
    places = crashes.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"), F.min("CRASH_ID").cast("long").alias("first_id"))

    # A position goes to each block that is at most two steps away: its neighbours' neighbours count too.
    lat, lon = F.radians("lat"), F.radians("lon")
    blocks, own = places, F.lit(True)
    for name, side in {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}.items():
        at = side * (EARTH_KM / within_km / BLOCK)
        blocks = blocks.withColumn(name, F.explode(F.sequence(F.floor(at - 2.01 / BLOCK), F.floor(at + 2.01 / BLOCK))))
        own &= F.floor(at) == F.col(name)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places in _whole_blocks(batches):
            yield from _clusters(places, within_km, least).to_batches()

    found = stored(blocks.withColumn("own", own).repartition("x", "y", "z").sortWithinPartitions("x", "y", "z").mapInArrow(
        search, "lat double, lon double, first_id long, label long, is_core boolean, own boolean, shared boolean"), "density")
    shared = found.where("is_core AND shared").groupBy("first_id").agg(F.min("label").alias("node"), F.collect_set("label").alias("others"))
    groups = connected_components(shared.select("node", F.explode("others").alias("other")), "node", "other")
    placed = found.where("own").join(groups.withColumnRenamed("node", "label"), "label", "left").groupBy("lat", "lon").agg(
        F.min(F.coalesce("component", "label")).alias("cluster_id"), F.first("is_core").alias("is_core"))
    return crashes.join(placed, ["lat", "lon"]).select("CRASH_ID", "cluster_id", "is_core")


def _block_of(places: pa.Table) -> np.ndarray:
    return np.stack([places[side].to_numpy() for side in "xyz"], 1)


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about ``ROWS`` positions that end where a block ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS:
            places = pa.Table.from_batches(held)
            blocks = _block_of(places)
            end = int((blocks != blocks[-1]).any(1).sum())
            if end:
                yield places.slice(0, end)
                held = places.slice(end).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _clusters(places: pa.Table, within_km: float, least: int) -> pa.Table:
    """The clusters of each block: its own positions, and core ones that it shares with other blocks.

    ``label`` is the smallest first crash of a core position in the same cluster, as far as the block knows it.
    """
    if not len(places):
        return _found(places, *[np.zeros(0, np.int64)] * 2, *[np.zeros(0, bool)] * 3)
    block = _block_of(places)
    lat, lon = np.radians(places["lat"].to_numpy()), np.radians(places["lon"].to_numpy())
    at = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1) * (EARTH_KM / within_km)
    limit = (2 * EARTH_KM / within_km * np.sin(min(within_km / EARTH_KM, np.pi) / 2)) ** 2  # squared, through the globe
    cubes = np.floor((at - block * BLOCK) / 0.57).astype(np.int64) + 8  # the diagonal is just below 1
    keys = cubes @ _PLACES + (np.cumsum((block != np.roll(block, 1, 0)).any(1)) << 18)
    order = np.argsort(keys, kind="stable")
    places, block, at, keys = places.take(pa.array(order)), block[order], at[order], keys[order]
    n, ids, own = (places[name].to_numpy() for name in ("n", "first_id", "own"))
    edges = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
    cubes, cube = keys[edges[:-1]], np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    wanted = cubes[:, None] + _STEPS @ _PLACES
    other = np.minimum(np.searchsorted(cubes, wanted), len(cubes) - 1)
    a, step = np.nonzero(cubes[other] == wanted)
    b = other[a, step]

    # Whether a position is core, which is sure up to one step outside the block.
    total = np.add.reduceat(n, edges[:-1])
    near = total[cube]
    thin = total < least
    one, two = np.concatenate([a[thin[a]], b[thin[b]]]), np.concatenate([b[thin[a]], a[thin[b]]])
    for i, j in _pairs(one, two, edges):
        close = _squared(at[i], at[j]) <= limit
        near += np.bincount(i[close], n[j[close]], len(near)).astype(np.int64)
    outside = np.abs(at / BLOCK - block - 0.5).max(1) * BLOCK - BLOCK / 2  # steps beyond the nearest face; negative inside
    core = (near >= least) & (outside <= 1.005)

    # Cubes are linked by their first core positions, and by others only if they are still in different clusters.
    chosen = np.flatnonzero(core)
    core_edges = np.searchsorted(chosen, edges)
    filled = np.diff(core_edges) > 0
    a, b = (side[filled[a] & filled[b]] for side in (a, b))
    first = at[chosen[core_edges[:-1][filled]]]
    firsts = np.cumsum(filled) - 1
    linked = _squared(first[firsts[a]], first[firsts[b]]) <= limit
    root = _joined(np.arange(len(cubes)), a[linked], b[linked])
    sizes = np.diff(core_edges)
    few = (root[a] != root[b]) & (sizes[a] * sizes[b] <= FEW)
    for i, j in _pairs(a[few], b[few], core_edges):
        close = _squared(at[chosen[i]], at[chosen[j]]) <= limit
        root = _joined(root, cube[chosen[i[close]]], cube[chosen[j[close]]])
    many = np.flatnonzero((root[a] != root[b]) & (sizes[a] * sizes[b] > FEW))
    touching = np.array([k for k in many if _touch(*[at[chosen[core_edges[c]:core_edges[c + 1]]] for c in (a[k], b[k])], limit)], np.int64)
    root = _joined(root, a[touching], b[touching])
    labels = np.full(len(cubes), np.iinfo(np.int64).max)
    np.minimum.at(labels, root[cube[core]], ids[core])

    # Others belong to the clusters of core positions near them.
    outer = own & ~core
    open_ = np.zeros(len(cubes), bool)
    open_[cube[outer]] = True
    every = np.flatnonzero(open_)
    rows, of = [chosen], [labels[root[cube[chosen]]]]
    for i, j in _pairs(np.append(one[open_[one]], every), np.append(two[open_[one]], every), edges):
        close = outer[i] & core[j]
        i, j = i[close], j[close]
        close = _squared(at[i], at[j]) <= limit
        rows.append(i[close])
        of.append(labels[root[cube[j[close]]]])
    rows, of = np.concatenate(rows), np.concatenate(of)
    shared = np.abs(outside[rows]) <= 1.02
    kept = own[rows] | shared
    rows = rows[kept]
    return _found(places, rows, of[kept], core[rows], own[rows], shared[kept])


def _found(places: pa.Table, rows: np.ndarray, *columns: np.ndarray) -> pa.Table:
    found = places.select(["lat", "lon", "first_id"]).take(pa.array(rows))
    for name, column in zip(("label", "is_core", "own", "shared"), columns):
        found = found.append_column(name, pa.array(column))
    return found


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def _pairs(a: np.ndarray, b: np.ndarray, edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions of the cubes ``a[i]`` and ``b[i]``, about ``PAIRS`` at a time."""
    sizes = np.diff(edges)
    ends = np.cumsum(sizes[a] * sizes[b])
    low = 0
    while low < len(a):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + PAIRS, "right")))
        counts = sizes[a[low:high]] * sizes[b[low:high]]
        pair = np.repeat(np.arange(low, high), counts)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
        yield edges[a[pair]] + at // sizes[b[pair]], edges[b[pair]] + at % sizes[b[pair]]
        low = high


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each set after linking the sets of ``a[i]`` and ``b[i]``."""
    root = root.copy()
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _touch(a: np.ndarray, b: np.ndarray, limit: float) -> bool:
    """Whether a position of ``a`` is near one of ``b``; halves are compared only if their bounds leave it open."""
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        low, high, other_low, other_high = a.min(0), a.max(0), b.min(0), b.max(0)
        if (np.maximum(0, np.maximum(low - other_high, other_low - high)) ** 2).sum() > limit:
            continue
        if len(a) * len(b) <= FEW:
            if (_squared(a[:, None], b) <= limit).any():
                return True
            continue
        if len(a) < len(b):
            a, b, low, high = b, a, other_low, other_high
        a = a[np.argsort(a[:, (high - low).argmax()])]
        waiting += [(a[:len(a) // 2], b), (a[len(a) // 2:], b)]
    return False
