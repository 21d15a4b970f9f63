"""Repeated lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from regiograph.llm import repeated_lines as rl


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(r, text, edits):
    for _ in range(edits):
        i = r.randrange(len(text) + 1)
        text = text[:i] + r.choice(["", "é", "xb", "q"]) + text[i + r.randrange(2):]
    return text


def test_within_edits_matches_the_whole_table(spark):
    r = random.Random(2)
    pairs = []
    for _ in range(600):
        a = "".join(r.choices("abé𝄞", k=r.choice((0, 1, 2, 5, 12))))
        pairs.append((a, changed(r, a, r.randrange(5))))
    df = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2, 3):
        got = df.select("a", "b", rl.within_edits(F.col("a"), F.col("b"), edits).alias("near")).collect()
        assert [x.near for x in got] == [distance(a, b) <= edits for a, b in pairs]


def made_up(seed, size):
    """Texts whose lines come from a few families with small changes."""
    r = random.Random(seed)
    bases = ["".join(r.choices("abcd ef", k=r.choice((19, 20, 21, 30, 45)))).strip() for _ in range(25)]
    return [(i, "\n".join(changed(r, r.choice(bases), r.choice((0, 0, 1, 2))) for _ in range(r.randrange(1, 6)))) for i in range(size)]


def check(docs, removed, edits):
    """The stated rules, by a comparison of all pairs of lines."""
    places = {}
    for k, t in sorted((d for d in set(docs) if d[1] is not None), key=str):
        for no, x in enumerate(t.split("\n")):
            places.setdefault(x.strip(" "), set()).add((k, no))
    gone = {(k, no) for k, own in removed.items() for no in own}
    long = [x for x in places if len(x) >= rl.LEAST_CHARS]
    stay = {x for x in long if places[x] - gone}
    near = {x: {y for y in long if y != x and abs(len(x) - len(y)) <= (k := min(edits, min(len(x), len(y)) // 10)) and distance(x, y) <= k} for x in long}
    assert gone <= {p for x in long for p in places[x]}
    for x in long:
        # Only the first of equal lines stays, or none, if a near one does.
        assert places[x] - gone == ({min(places[x])} if x in stay else set())
        assert x in stay or near[x] & stay
        for y in near[x] & stay if x in stay else ():
            assert all(near[z] - stay for z in (x, y))
    return len(long) - len(stay)


def test_removed_lines_match_all_pairs(spark):
    docs = made_up(1, 60) + [(900, None), (901, ""), (902, "\n\n"), (903, "long " * 20_000), (904, "longer " * 20_000 + "\nx")]
    df = spark.createDataFrame([(*d, 0, "h") for d in docs], "doc_id long, text string, no int, hash string")
    for edits in (1, 2, rl.EDITS):
        got = {r.doc_id: r.removed for r in rl.find_repeated_lines(df, edits=edits).collect()}
        assert got.keys() == {k for k, _ in docs} and check(docs, got, edits) >= 10


def test_a_line_stays_unless_a_near_one_does(spark):
    """Each line of a chain is near the next one only."""
    line = "abcdefghij klmnopqrst uvw"
    chain = ["".join("#" if j < 2 * n else c for j, c in enumerate(line)) for n in range(9)]
    docs = list(enumerate(chain))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    removed = {r.doc_id: r.removed for r in rl.find_repeated_lines(df).collect()}
    assert check(docs, removed, rl.EDITS) >= 3


def test_texts_lose_those_lines_only(spark):
    docs = made_up(7, 40) + [(900, None), (901, ""), (902, "short\n\nlines")]
    docs += [docs[3], docs[3]]  # a row three times
    df = spark.createDataFrame([(k, "c", t) for k, t in docs], "doc_id long, gone_key string, text string")
    want = {r.doc_id: r.removed for r in rl.find_repeated_lines(df).collect() if r.removed}
    assert check(docs, want, rl.EDITS) >= 10
    left = []
    for k, t in docs:
        if k in want:
            t = "\n".join(x for i, x in enumerate(t.split("\n")) if i not in want[k])
            if not t.strip():
                continue
        left.append((k, "c", t))
    got = rl.drop_repeated_lines(df)
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(left, key=str)
    assert rl.drop_repeated_lines(df.limit(0)).count() == 0


def test_a_changed_word_or_number_is_near(spark):
    """Pairs of lines with one word, date or number changed lose one line each."""
    pairs = [("Opening hours of the town library in winter: ten to four", "Opening hours of the town library in summer: ten to four"),
             ("Last updated on 2024-03-17 by the editors of this page", "Last updated on 2024-11-28 by the editors of this page"),
             ("Page 12 of the report", "Page 47 of the report")]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(x for p in pairs for x in p)], "doc_id long, text string")
    gone = {r.doc_id // 2: r.removed for r in rl.find_repeated_lines(df).filter(F.size("removed") > 0).collect()}
    assert gone == {0: [0], 1: [0], 2: [0]}
    assert rl.drop_repeated_lines(df).count() == 3
