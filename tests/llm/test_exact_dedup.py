"""Equal texts against a dictionary of whole texts."""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict

from regiograph.llm.exact_dedup import DigestIndex, deduplicate, document_copies


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def check(rows, docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[lower(text)].append(doc_id)
    want = sorted((d, max(groups[lower(t)]), len(groups[lower(t)]), d == max(groups[lower(t)]),
                   hashlib.sha256(lower(t).encode()).hexdigest()) for d, t in docs)
    assert sorted(map(tuple, rows)) == want


def test_documents_match_plain_groups(spark, data_root):
    for size in ("sf0.001", "odd"):
        docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/{size}/documents.parquet").select("doc_id", "text").collect()]
        check(document_copies(spark, f"{data_root}/{size}").collect(), docs)


def test_case_accents_missing_and_repeated_rows(spark):
    docs = [(1, "A b"), (2, "a B"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, " "), (7, " "), (8, "x" * 100_000)]
    df = spark.createDataFrame([(*d, "n") for d in docs], "doc_id long, text string, digest string")
    for arrivals in (1, 3):
        index = DigestIndex(spark, f"d_{uuid.uuid4().hex}", 4)
        check(deduplicate(df, index, arrivals=arrivals).collect(), docs)


def test_index_keeps_what_it_knew(spark):
    index = DigestIndex(spark, f"d_{uuid.uuid4().hex}", 4)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    later = spark.createDataFrame([(5, "A"), (6, "c")], "doc_id long, text string")
    assert deduplicate(first.limit(0), index).count() == 0
    deduplicate(first, index).collect()
    got = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(later, index).collect()}
    assert got == {5: (1, False), 6: (6, True)}
    assert index.rows().count() == 3


def test_rows_without_a_key_are_returned(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "A"), (None, "b"), (2, "c")], "doc_id long, text string")
    for arrivals in (1, 2):
        got = deduplicate(docs, DigestIndex(spark, f"d_{uuid.uuid4().hex}", 4), arrivals=arrivals).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got), key=str) == sorted(
            [(None, 1, 2, False), (1, 1, 2, True), (None, None, 1, True), (2, 2, 1, True)], key=str)
