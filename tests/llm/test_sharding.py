"""Shards are contiguous, gapless and near equal in bytes."""

from __future__ import annotations

import zlib

from regiograph.llm.sharding import cut_shards, document_shards


def plain_cut(sizes, shards):
    total, before, out, seen = sum(sizes), 0, [], {}
    for n in sizes:
        shard = (2 * before + n) * shards // (2 * total)
        out.append((shard, seen.setdefault(shard, 0)))
        seen[shard] += 1
        before += n
    return out


def test_documents_match_a_running_sum(spark, data_root):
    for size in ("sf0.001", "odd"):
        texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{data_root}/{size}/documents.parquet").collect()}
        rows = sorted(document_shards(spark, f"{data_root}/{size}").collect(), key=lambda r: r.doc_id)
        assert [r.doc_id for r in rows] == sorted(texts)
        assert [(r.size, r.text_crc32) for r in rows] == [(len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in rows]
        assert [(r.shard, r.slot) for r in rows] == plain_cut([r.size for r in rows], 16)


def test_one_large_row_ties_and_extra_columns(spark):
    rows = [(i // 2, 1 if i != 7 else 1000, i, "x", i, "y") for i in range(20)]
    df = spark.createDataFrame(rows, "k int, size long, shard int, _row string, _before int, n string")
    got = cut_shards(df, "size", ["k"], shards=4)
    assert got.columns == ["k", "size", "_row", "_before", "n", "shard", "slot"]
    got = got.collect()
    assert sorted(r._before for r in got) == list(range(20)) and {r._row + r.n for r in got} == {"xy"}
    assert {r.shard for r in got} in ({0, 2, 3}, {0, 1, 3}, {0, 2}, {0, 1, 2, 3})
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_empty_table(spark):
    assert cut_shards(spark.createDataFrame([], "k int, size long"), "size", ["k"]).count() == 0
