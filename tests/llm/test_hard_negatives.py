"""Hard negatives against a search through all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regiograph.llm import hard_negatives
from regiograph.llm.hard_negatives import mine

SCHEMA = "id BIGINT, label INT, vector ARRAY<DOUBLE>"


def by_hand(rows, anchors, positives=5, negatives=5):
    """Every score of every anchor, sorted."""
    out = set()
    for a, label, v in (r for r in rows if r[0] in anchors):
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("query_block", [16_384, 3])
def test_same_as_all_pairs(spark, monkeypatch, query_block):
    monkeypatch.setattr(hard_negatives, "INDEX_ROWS", 150)  # several parts for each task
    random = np.random.default_rng(11)
    centres = random.normal(0, 60, (6, 7))
    vectors = np.round(centres[random.integers(0, 6, 900)] + random.normal(0, 25, (900, 7)))
    vectors[200:500] = vectors[3]  # a third of the rows are the same: ties go by id
    rows = [(i, int(random.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    got = mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("id") % 60 == 0, query_block=query_block).collect()
    expected = by_hand(rows, {i for i in range(0, 900, 60)})
    assert len(got) == len(expected) > 200 and {tuple(r) for r in got} == expected


def test_odd_rows(spark):
    rows = [(0, 1, [2.0, 0.0]), (1, 1, [3.0, 0.0]), (2, 2, [3.0, 9.0]), (2, 2, [3.0, 9.0]), (3, None, [3.0, 0.0]), (4, 2, None),
            (None, 2, [3.0, 0.0]), (5, 2, [3.0]), (6, 3, [2.0, 1.0]), (7, 1, [-1.0, 0.0]), (8, 4, [-1.0, 0.0])]
    got = mine(spark.createDataFrame(rows, SCHEMA).withColumn("cell", F.lit("own")), F.col("id") == 0).collect()
    # 4 is below 80 hundredths of 6; the repeated row 2 counts twice; below zero there is no window.
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2, 6, 6), (0, 1, 2, 2, 6, 6)]


def test_nothing_to_search(spark):
    rows = spark.createDataFrame([(1, 1, [1.0])], SCHEMA)
    assert mine(rows, F.col("id") == 1).collect() == []
    assert mine(rows, F.col("id") == 2).collect() == []
    assert mine(rows.limit(0), F.col("id") == 1).collect() == []
