"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from liftoff.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string, slot string"


def _brute_force(rows, parts, entries, rounds):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    scaled = np.array([[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in kept])
    width = scaled.shape[1] // parts
    books, codes, errors = [], [], 0
    for k in range(parts):
        own = scaled[:, k * width:(k + 1) * width]
        book = own[:entries].copy()
        for turn in range(rounds + 1):
            away = ((own[:, None] - book) ** 2).sum(axis=2)
            nearest = away.argmin(axis=1)
            if turn < rounds:
                for e in set(nearest.tolist()):
                    book[e] = own[nearest == e].sum(axis=0) // (nearest == e).sum()
        books.append(book)
        codes.append(nearest)
        errors = errors + away.min(axis=1)
    return {(r[0], r[2], "".join(f"{c[i]:02x}" for c in codes), int(errors[i])) for i, r in enumerate(kept)}, np.array(books)


@pytest.mark.parametrize("spread, entries", [(0.02, 16), (1.0, 16), (0.0, 5), (0.3, 256)])
def test_codes_equal_brute_force(spark, monkeypatch, spread, entries):
    monkeypatch.setattr(vector_codes, "BLOCK", 150)
    pick = random.Random(1)
    centres = [[pick.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [c + pick.gauss(0, spread) for c in pick.choice(centres)], pick.choice([1, 2, None]), "x", "y")
            for i in range(500)]
    rows += [rows[7]] * 30 + [(900, None, 1, "x", "y"), (901, [None] * 8, 1, "x", "y"), (902, [float("nan")] * 8, 1, "x", "y"),
                             (903, [float("-inf")] * 8, 1, "x", "y"), (904, [], 1, "x", "y"), (None, [0.5] * 8, 1, "x", "y")]
    codes, books = vector_codes.compress_vectors(
        spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=entries, rounds=3)
    want, want_books = _brute_force(rows, 4, entries, 3)
    got = codes.collect()
    assert len(got) == 531 and {tuple(r) for r in got} == want
    assert (books == want_books).all()


def test_bounds_assign_whole_nodes():
    rows = np.repeat(np.array([[0, 0], [1000, 1000]]), 200, axis=0) + np.arange(400)[:, None] % 3
    found = list(vector_codes.assign(vector_codes.BoxTree(rows, 8), vector_codes.BoxTree(np.array([[990, 990], [5, 5]]), 1)))
    assert sorted((end - start, nearest) for start, end, nearest in found) == [(200, 0), (200, 1)]


def test_far_apart_components_stay_exact():
    pick = np.random.default_rng(2)
    for largest in (1 << 10, 1 << 27):
        rows, book = (pick.integers(-largest, largest, (n, 4)) for n in (300, 20))
        tree, found = vector_codes.BoxTree(rows, 8), np.empty(300, np.int64)
        for start, end, nearest in vector_codes.assign(tree, vector_codes.BoxTree(book, 1)):
            found[tree.order[start:end]] = nearest
        assert (found == ((rows[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_odd_tables_have_defined_results(spark):
    codes, _ = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0
    for vectors in ([[1.0] * 8, [1.0] * 4], [[1e9] * 8]):
        with pytest.raises(Exception, match="components|beyond"):
            vector_codes.compress_vectors(
                spark.createDataFrame([(i, v, 1, "", "") for i, v in enumerate(vectors)], SCHEMA))[0].collect()
