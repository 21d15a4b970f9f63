"""Benchmark passages against a plain search of every window."""

from __future__ import annotations

import hashlib
import re

from regiograph.llm.contamination import contamination_report, decontaminate, find_passages, words_hit

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_report(docs, items, window=10):
    """doc -> (words, words hit, sorted item ids), by comparing every window."""
    out = {}
    for doc_id, text in docs:
        doc, hit, found = words(text), set(), set()
        joined = " ".join(["", *doc, ""])
        for item_id, item_text in items:
            item = words(item_text)
            n = min(window, len(item))
            for i in range(len(item) - n + 1) if n else []:
                if " ".join(["", *item[i:i + n], ""]) not in joined:
                    continue
                for p in range(len(doc) - n + 1):
                    if doc[p:p + n] == item[i:i + n]:
                        hit.update(range(p, p + n))
                        found.add(str(item_id))
        out[doc_id] = (len(doc), len(hit), sorted(found))
    return out


def check(rows, wanted):
    assert len(rows) == len(wanted)
    for r in rows:
        n, hit, items = wanted[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(items)), r.doc_id
        assert r.items_sha256 == hashlib.sha256(",".join(items).encode()).hexdigest()
        assert r.contaminated == (hit > 0)


def test_report_matches_plain_search(spark, data_root):
    for size in ("sf0.001", "odd"):
        folder = f"{data_root}/{size}"
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        check(contamination_report(spark, folder).collect(), plain_report(docs, items))


DOCS = [(1, None), (2, ""), (3, "?!"), (4, "x One, two THREE y"), (5, "a a a a a a"), (6, "one two"), (7, "ÉTÉ b été c"),
        (8, "one two three one two three four"), (8, "one two three one two three four"), (9, "p q " * 3000)]
ITEMS = [(10, "one two three four"), (9, "a a a"), (9, "a a a"), (None, None), (12, ""), (13, "Été"), (14, "three"), (15, "q p q p q")]


def test_short_items_repeats_and_missing_texts(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for block in (2_000_000, 10):
        found = find_passages(docs, items, window=3, block_chars=block)
        got = {r.doc_id: (r.found.n_words, r.hit, sorted({p.item_id for p in r.found.passages}))
               for r in found.withColumn("hit", words_hit(found["found.passages"])).collect()}
        assert got == plain_report(DOCS, ITEMS, window=3)


def test_longest_matches_and_their_places(spark):
    docs = spark.createDataFrame([(8, "zero one two three one two three four", 1)], "doc_id long, text string, found int")
    items = spark.createDataFrame([(10, "one two three four")], "item_id long, text string")
    row = find_passages(docs, items, window=3).first()
    assert row.found == 1
    assert sorted(map(tuple, row.found_.passages)) == [("10", 1, 0, 3), ("10", 4, 0, 4)]


def test_decontaminate_keeps_clean_rows_whole(spark):
    docs = spark.createDataFrame([(1, "one two three four", 5), (2, "one two", None), (3, None, 7)], "doc_id long, text string, found int")
    items = spark.createDataFrame([(10, "two three four")], "item_id long, text string")
    kept = decontaminate(docs, items)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(2, "one two", None), (3, None, 7)]
    assert decontaminate(docs, items.limit(0)).count() == 3
    assert decontaminate(docs.limit(0), items).count() == 0
