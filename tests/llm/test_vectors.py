"""Clustering and compression of vectors against plain versions, on rows made up for the test."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.llm import clustering, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, expires string, code string, error string"


def made_up_rows(count, dimension, seed=1, centres=5):
    r = np.random.default_rng(seed)
    middle = r.normal(size=(centres, dimension))
    vectors = (middle[r.integers(0, centres, count)] + r.normal(size=(count, dimension)) * 0.4).astype(np.float32)
    rows = [(int(i), v.tolist(), int(i) % 3 if i % 7 else None, "a", "b", "c", "d") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * dimension, [math.nan] + [0.5] * (dimension - 1), [math.inf] + [0.5] * (dimension - 1)]
    return rows + rows[:9] + [(count + i, v, 1, "a", "b", "c", "d") for i, v in enumerate(odd)] + [(None, rows[3][1], None, "a", "b", "c", "d")]


def whole_rows(rows, dimension):
    return [r for r in rows if r[1] is not None and len(r[1]) == dimension and all(x is not None and math.isfinite(x) for x in r[1])]


def nearest(vector, centroids):
    distances = [sum((x - y) ** 2 for x, y in zip(vector, c)) for c in centroids]
    return min(range(len(distances)), key=lambda i: (distances[i], i)), min(distances)


def means(old, members):
    return [[sum(c) // len(m) for c in zip(*m)] if m else o for o, m in zip(old, members)]


def plain_clusters(rows, k, rounds, scale):
    vectors = [(r[0], [math.floor(scale * x) for x in r[1]]) for r in rows]
    centroids = [v for _, v in sorted(vectors, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))[:k]]
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in vectors:
            members[nearest(v, centroids)[0]].append(v)
        centroids = means(centroids, members)
    return [(i, *nearest(v, centroids)) for i, v in vectors], centroids


@pytest.mark.parametrize("rounds,scale", [(1, 2), (2, 64), (8, 2), (9, 64)])  # a coarse scale makes equal distances common
def test_clusters_equal_plain_rounds(spark, rounds, scale):
    rows = made_up_rows(150, 5, seed=rounds)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = clustering.cluster_vectors(frame, 6, rounds, F.lit(1), 5, scale)
    wanted, centroids = plain_clusters(whole_rows(rows, 5), 6, rounds, scale)
    assert found.centroids.tolist() == centroids
    assert sorted(map(str, map(tuple, found.members.collect()))) == sorted(map(str, wanted))


def test_only_expired_vectors_are_rescanned(spark, monkeypatch):
    entered, add = [], clustering._Heaps.add

    def counted(heaps, entries):
        entered.append(add(heaps, entries).count())
        return heaps._read(heaps.runs[-1])

    monkeypatch.setattr(clustering._Heaps, "add", counted)
    frame = spark.createDataFrame(made_up_rows(2000, 8), SCHEMA)
    clustering.cluster_vectors(frame, 5, 9, F.lit(1), 8).members.count()
    assert entered[0] == 2010 and len(entered) == 8 and entered[-1] < 400


def test_few_or_no_vectors(spark):
    rows = made_up_rows(9, 4)[:3]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = clustering.cluster_vectors(frame, 8, 4, F.lit(1), 4)
    assert len(found.centroids) == 3 and {r.distance for r in found.members.collect()} == {0}
    assert clustering.cluster_vectors(frame.limit(0), 8, 4, F.lit(1), 4).members.count() == 0
    codes = vector_codes.compress_vectors(frame)
    assert sorted(r.code for r in codes.codes.collect()) == ["00" * 4 + "00" * 4, "01" * 4 + "00" * 4, "02" * 4 + "00" * 4]
    assert vector_codes.compress_vectors(frame.limit(0)).codes.count() == 0


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 9), st.integers(1, 12), st.integers(0, 1000), st.sampled_from([2, 50, 100_000]))
def test_nearest_entries_equal_plain_distances(width, entries, seed, spread):
    r = np.random.default_rng(seed)
    cut, books = r.integers(-spread, spread, (20, 3, width)), r.integers(-spread, spread, (3, entries, width))
    got, errors = vector_codes.nearest_entries(cut, books)
    for i in range(20):
        for part in range(3):
            assert (got[i, part], errors[i, part]) == nearest(cut[i, part].tolist(), books[part].tolist())


def test_coefficients_come_in_order_of_sign_changes():
    for length in (1, 2, 8, 16):
        matrix = vector_codes.walsh_hadamard(np.eye(length, dtype=np.int64), length).T
        assert [int((np.diff(row) != 0).sum()) for row in matrix] == list(range(length))


def test_codes_equal_plain_rounds(spark):
    rows = made_up_rows(120, 16)
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=8, entries=6, rounds=4, scale=32)
    kept = sorted(whole_rows(rows, 16) + [r for r in rows if r[1] == []], key=lambda r: (r[0] is None, r[0]))
    vectors = [[math.floor(32 * x) for x in r[1]] or [0] * 16 for r in kept]
    codes, errors = [""] * len(kept), [0] * len(kept)
    for part in range(8):
        cut = [v[2 * part:2 * part + 2] for v in vectors]
        book = cut[:6]
        for _ in range(4):
            members = [[] for _ in book]
            for v in cut:
                members[nearest(v, book)[0]].append(v)
            book = means(book, members)
        assert found.codebooks[part].tolist() == book
        for i, v in enumerate(cut):
            entry, error = nearest(v, book)
            codes[i] += f"{entry:02x}"
            errors[i] += error
    wanted = [(r[0], r[2], c, e) for r, c, e in zip(kept, codes, errors)]
    assert sorted(map(str, map(tuple, found.codes.collect()))) == sorted(map(str, wanted))


def test_too_large_components_are_an_error(spark):
    frame = spark.createDataFrame([(1, [1e9, 1.0], 1)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(Exception, match="not supported"):
        vector_codes.compress_vectors(frame)
