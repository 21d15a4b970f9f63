"""Secret findings on made-up texts and findings."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from regiograph.llm import secrets


def made_up(seed, count):
    """Texts with invented credentials, checksums and numbers; the places of the credentials."""
    r, docs = random.Random(seed), []
    word = lambda: r.choice(["river", "stone", "garden", "window", "letter", "simple"])
    text = lambda kind, n: "".join(r.choices(kind, k=n))
    for i in range(count):
        before = " ".join(word() for _ in range(r.randrange(1, 30))) + " "
        kind = i % 6
        value = (text("0123456789abcdef", 40), "AKIA" + text("ABCDEFGHJKLMNPQR234567", 14) + "A7", text("0123456789abcdef", 18),
                 text("0123456789", 16), text("0123456789abcdef", 40), word() + "-" + word() + "-" + word() + "-2024")[kind]
        lead = ('token = "', "", "password=", "", "commit ", "file ")[kind]
        docs.append((i, before + lead + value + ('" ' if kind == 0 else " ") + word(), len(before + lead) if kind < 3 else None, len(value)))
    return docs


def test_held_out_findings(spark):
    """The forest learns from one set of labelled findings and is right on another."""
    learn, held = made_up(1, 600), made_up(2, 600)
    labels = spark.createDataFrame([(i, int(at is not None)) for i, _, at, _ in learn], "key long, label int")
    found = secrets.candidates(spark.createDataFrame([d[:2] for d in learn], "doc_id long, text string"))
    got = {r.doc_id: [(s.start, s.end) for s in r.secrets] for r in
           secrets.find_secrets(spark.createDataFrame([d[:2] for d in held], "doc_id long, text string"), found.join(labels, "key")).collect()}
    right = sum(got[i] == ([(at, at + n)] if at is not None else []) for i, _, at, n in held)
    assert right >= 0.97 * len(held)


def test_documents(spark, data_root):
    for size in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet")
        texts = {}
        for r in docs.collect():
            texts.setdefault(r.doc_id, []).append(r.text or "")
        rows = secrets.document_secrets(spark, f"{data_root}/{size}").collect()
        assert len(rows) == docs.count()
        keys = [t[s.start:s.end] for r in rows for t in texts[r.doc_id][:1] for s in r.secrets if len(texts[r.doc_id]) == 1]
        assert keys and not any(k.isdigit() for k in keys)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " "), (None, "password=a1b2c3d4e5f6a7b8c9"), (5, "password=a1b2c3d4e5f6a7b8c9"), (5, "password=a1b2c3d4e5f6a7b8c9"),
            (6, "x" * 100_000 + " password=a1b2c3d4e5f6a7b8c9 and password=a1b2c3d4e5f6a7b8c9")]
    df = spark.createDataFrame([(*r, "v") for r in rows], "doc_id long, text string, value string")
    got = secrets.find_secrets(df).withColumn("n", F.size("secrets")).collect()
    assert sorted((str(r.doc_id), r.n_candidates, r.n) for r in got) == [
        ("1", 0, 0), ("2", 0, 0), ("3", 0, 0), ("5", 1, 1), ("5", 1, 1), ("6", 2, 2), ("None", 1, 1)]
    assert secrets.find_secrets(df.limit(0)).count() == 0


def test_every_occurrence_has_its_own_span(spark):
    """A value that stands twice, first within a longer string, is found at both of its own places."""
    value = "a1b2c3d4e5f6a7b8c9"  # made up for the test
    text = f"é😀 /files/{value}/x,y password={value}\n\"and\" secret: '{value}'"
    df = spark.createDataFrame([(1, text), (2, f"{value} {value}")], "doc_id long, text string")
    got = {}
    for r in secrets.candidates(df).orderBy("key", "at").collect():
        assert (text if r.key == 1 else f"{value} {value}")[r.start:r.start + len(r.value)] == r.value
        got.setdefault(r.key, []).append((r.value, r.second_before, r.before, r.after))
    assert got == {1: [(f"/files/{value}/x", None, "é😀", "y"), (value, "y", "password", "and"), (value, "and", "secret", "")],
                   2: [(value, None, None, value), (value, None, value, None)]}
    spans = {r.doc_id: [text[s.start:s.end] for s in r.secrets] for r in secrets.find_secrets(df).collect()}
    assert spans[1].count(value) == 2


def test_named_values_of_any_form(spark):
    """A name makes a value a candidate, however short it is and whatever it holds."""
    # All credentials are made up for the test.
    cases = {"password=Tr0ub4dor&3": "Tr0ub4dor&3", "my pwd: hunter2024, then": "hunter2024", '{"passphrase": "correct horse, battery (staple)"}': "correct horse, battery (staple)",
             "run --password s3cr!t now": "s3cr!t", "https://a.b/?token=ab12&user=joe": "ab12", "the_second_long_api_key_2=xyz": "xyz", "secret=" + "a1&" * 20_000 + "z).": "a1&" * 20_000 + "z",
             "Author: Jo Smith": None, "the token was lost": None}
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(df).collect()}
    for i, (text, value) in enumerate(cases.items()):
        assert [text[a:b] for a, b in got[i]] == ([value] if value else []), text


def test_words_of_a_sentence_are_no_secrets(spark):
    """After "password:" stands a word in prose and a credential in settings."""
    r = random.Random(5)
    words = ["please", "see", "ask", "which", "never", "the", "contact", "Reset", "your"]
    # All credentials are made up for the test.
    keys = ["".join(r.choices("abcdefghjkmnpqrstuvwxyz0123456789", k=r.choice((10, 16, 24, 40)))) + "7" for _ in range(60)]
    texts = [f"settings: password={k} and more" for k in keys[:40]] + [f"I forgot my password: {w} today" for w in words]
    real = [f"the token: {k} is new" for k in keys[40:]]
    prose = ["I forgot my password: please reset it today", "token: see the manual", "secret: nobody knows"]
    df = spark.createDataFrame(list(enumerate(texts + real + prose)), "doc_id long, text string")
    got = {x.doc_id: [(s.start, s.end) for s in x.secrets] for x in secrets.find_secrets(df).collect()}
    for i, text in enumerate(texts + real + prose):
        want = [k for k in keys if k in text]
        assert [text[a:b] for a, b in got[i]] == want, text
    alone = secrets.find_secrets(spark.createDataFrame(list(enumerate(prose)), "doc_id long, text string"))
    assert alone.filter(F.size("secrets") > 0).count() == 0
