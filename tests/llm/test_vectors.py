"""Vector operators on small made-up rows, against brute force."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmetrics.llm import nearest, vector_codes, whitening
from cabmetrics.llm.vectors import rounded

DDL = "vec_id long, label int, embedding array<float>"
#: Vectors that take no part.
LEFT_OUT = [
    (9001, 1, None), (9002, None, []), (9003, 1, [1.0, None] * 4),
    (9004, 1, [float("nan")] + [0.0] * 7), (9005, 1, [float("inf")] + [0.0] * 7), (9006, 1, [0.0] * 7 + [float("-inf")]),
]


def made(count: int, dims: int = 8, spread: float = 0.2, seed: int = 3) -> np.ndarray:
    """Made-up vectors; every third one is the same."""
    rows = np.random.default_rng(seed).normal(0, spread, (count, dims)).astype(np.float32)
    rows[::3] = rows[:1]
    return rows


def frame(spark, rows, ids=None):
    kept = [(int(k), int(k) % 3 or None, row.tolist()) for k, row in zip(ids if ids is not None else range(len(rows)), rows)]
    return spark.createDataFrame(kept + LEFT_OUT, DDL)


def test_whitened_vectors_have_the_directions_of_the_covariance(spark):
    rows = made(300)
    found = whitening.fit(frame(spark, rows), components=5)
    x = np.floor(rows.astype(float) * 64).astype(int)
    fitted = np.unique(x, axis=0)
    mean, n = fitted.mean(0), len(fitted)
    values, vectors = np.linalg.eigh((fitted - mean).T @ (fitted - mean) / n)
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    assert found.n == n and found.identity_error < 1e-9
    assert np.allclose(found.variances, values, rtol=1e-12)
    got = {r.vec_id: r for r in whitening.whiten(frame(spark, rows), found).collect()}
    assert sorted(got) == list(range(300))
    want = (x - mean) @ vectors / np.sqrt(values)
    signs = np.sign(np.sum(found.directions * vectors.T, axis=1))
    assert np.allclose([np.array(got[k].whitened) * signs for k in range(300)], want, atol=1e-9)
    assert all(int(got[k].deviation) == int(((n * x[k] - fitted.sum(0)) ** 2).sum()) for k in range(300))


def test_the_characteristic_polynomial_is_exact(spark):
    assert whitening.characteristic_polynomial(spark, [[2, 1, 0], [1, 2, 1], [0, 1, 2]]) == [-4, 10, -6, 1]
    # Roots 5, 5 and 1: equal roots count each time and have vectors at right angles.
    square = [[5, 0, 0], [0, 3, 2], [0, 2, 3]]
    roots = whitening.largest_roots(whitening.characteristic_polynomial(spark, square), 3)
    assert roots == [5 << whitening.ROOT_BITS, 5 << whitening.ROOT_BITS, 1 << whitening.ROOT_BITS]
    found = whitening.directions(spark, square, roots)
    assert np.allclose(found @ found.T, np.eye(3)) and np.allclose(square @ found[0], 5 * found[0])


def test_directions_without_variance_are_left_out(spark):
    one = frame(spark, np.ones((4, 8), np.float32))
    assert [r.whitened for r in whitening.whiten(one, whitening.fit(one)).collect()] == [[]] * 4
    line = frame(spark, np.outer(np.arange(6), np.ones(8)).astype(np.float32))
    assert len(whitening.fit(line).variances) == 1
    none = frame(spark, made(0))
    assert whitening.fit(none) is None and whitening.whiten(none, None).count() == 0


def brute_codes(rows: np.ndarray, entries: int, rounds: int):
    x = np.floor(rows.astype(float) * vector_codes.SCALE).astype(np.int64)
    books, codes, errors = [], [], 0
    for part in np.split(x, vector_codes.PARTS, 1):
        book = part[:entries].copy()
        for left in reversed(range(rounds + 1)):
            apart = ((part[:, None] - book) ** 2).sum(2)
            code = apart.argmin(1)
            for k in set(code) if left else ():
                book[k] = part[code == k].sum(0) // (code == k).sum()
        books.append(book)
        codes.append(code)
        errors = errors + apart.min(1)
    return np.array(books), ["".join(f"{c:02x}" for c in row) for row in np.array(codes).T], errors.tolist()


@pytest.mark.parametrize("spread", [0.2, 0.002, 30000.0])
def test_codes_equal_brute_force(spark, spread):
    rows = made(500, spread=spread)
    points = rounded(frame(spark, rows), "embedding", vector_codes.SCALE)
    books = vector_codes.learn(points, entries=40, rounds=3)
    want_books, codes, errors = brute_codes(rows, 40, 3)
    assert (books == want_books).all()
    got = sorted((r.vec_id, r.code, r.error) for r in vector_codes.encode(points, books).collect())
    assert got == list(zip(range(500), codes, errors))


def test_few_vectors_and_clashing_names_are_coded(spark):
    few = frame(spark, made(3)).selectExpr("*", "'a' AS code", "'b' AS cells", "'c' AS part")
    coded, books = vector_codes.compress(few)
    assert books.shape == (4, 3, 2)
    assert {(r.part, r.label) for r in coded.collect()} == {("c", None), ("c", 1), ("c", 2)}
    assert vector_codes.compress(frame(spark, made(0)))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress(frame(spark, made(3, dims=6)))


@pytest.mark.parametrize("spread", [0.2, 2e5])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, spread):
    for name, value in {"BUCKET_ROWS": 100, "ANNULUS_ROWS": 16, "SHARE_ROWS": 20, "BLOCK_ROWS": 8, "PIVOTS": 6}.items():
        monkeypatch.setattr(nearest, name, value)
    rows, ids = made(600, spread=spread), np.random.default_rng(4).permutation(600)
    rows[300:] *= 3
    found = nearest.search(frame(spark, rows, ids).withColumn("beat", F.lit("x")), F.col("vec_id") % 10 == 0)
    x = np.floor(rows.astype(float) * nearest.SCALE).astype(np.int64)
    want = []
    for at in np.flatnonzero(ids % 10 == 0):
        scores = [(-int(sum(int(a) * int(b) for a, b in zip(x[at], row))), int(k)) for k, row in zip(ids, x) if k != ids[at]]
        want += [(int(ids[at]), rank + 1, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:5])]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_few_vectors_give_fewer_ranks(spark):
    found = nearest.search(frame(spark, made(4)), F.col("vec_id") < 2)
    assert Counter(r.question for r in found.collect()) == {0: 3, 1: 3}
    assert nearest.search(frame(spark, made(0)), F.lit(True)).count() == 0
