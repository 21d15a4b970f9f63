"""Whitened vectors against the same steps in numpy."""

import numpy as np
from pyspark.sql import functions as F

from regiograph.llm.whitening import BLOCK_ROWS, usable, whiten


def by_hand(x, components):
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.sum(axis=0) / len(distinct)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    return (x - distinct.sum(axis=0) / len(distinct)) @ axes / np.sqrt(variances), variances


def test_rows_of_several_blocks_match_numpy(spark):
    random = np.random.default_rng(3)
    x = (random.normal(0, 40, (BLOCK_ROWS + 700, 5)) @ random.normal(0, 1, (5, 5))).astype(int) + 1_000_000
    x[500:2500] = x[0]  # one vector makes up a third of all rows
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id BIGINT, x ARRAY<BIGINT>")
    out, fit = whiten(rows, "id", "x", 3)
    got = out.orderBy("id").toPandas()
    expected, variances = by_hand(x, 3)
    whitened = np.stack(got.whitened)
    assert fit.count == len(np.unique(x, axis=0)) and fit.identity_error < 1e-9
    np.testing.assert_allclose(fit.variances, variances, rtol=1e-9)
    np.testing.assert_allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    # One sign for each axis, the same for all rows.
    assert (np.abs((whitened * np.sign(expected)).sum(axis=0)) > np.abs(whitened).sum(axis=0) - 1e-4).all()
    sums = np.unique(x, axis=0).sum(axis=0)
    assert [int(d) for d in got.deviation] == [int(d) for d in ((fit.count * x - sums) ** 2).sum(axis=1)]


def test_odd_rows_and_columns(spark):
    rows = spark.createDataFrame(
        [(1, [1, 5], "a"), (2, [3, 5], None), (2, [3, 5], "b"), (3, None, "c"), (4, [1, 2, 3], "d"), (5, [], "e")],
        "id INT, x ARRAY<BIGINT>, place STRING").withColumn("whitened", F.lit("old"))
    out, fit = whiten(rows, "id", "x")
    got = out.orderBy("id", "place").collect()
    # The second entry never varies, so there is one axis.
    assert [(r.id, r.place, len(r.whitened)) for r in got] == [(1, "a", 1), (2, None, 1), (2, "b", 1)]
    assert fit.count == 2 and [abs(round(r.whitened[0], 9)) for r in got] == [1, 1, 1]


def test_without_spread_there_are_no_axes(spark):
    rows = spark.createDataFrame([(1, [7, 7]), (2, [7, 7])], "id INT, x ARRAY<BIGINT>")
    out, fit = whiten(rows, "id", "x")
    assert [(r.whitened, r.deviation) for r in out.collect()] == [([], 0), ([], 0)] and fit.count == 1
    out, fit = whiten(rows.limit(0), "id", "x")
    assert out.collect() == [] and out.columns == ["id", "x", "deviation", "whitened"] and fit is None


def test_usable(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, None]), (3, [float("nan")]), (4, [float("-inf")]), (5, None)],
                                 "id INT, v ARRAY<FLOAT>")
    assert [r.id for r in rows.where(usable(F.col("v"))).collect()] == [1]
