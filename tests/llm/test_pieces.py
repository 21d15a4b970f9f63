"""Piece ids against the tokenizer's own library, and round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from regiograph.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tables(model_file):
    return pieces.PieceTables(model_file)


def test_ids_match_the_library(tables, model_file):
    library, r = sentencepiece.SentencePieceProcessor(model_file=model_file), random.Random(1)
    names = [n.replace(pieces.SPACE, " ") for n in tables.names]
    texts = ["", " ", "   ", "  a     b ", "a" * 300, " " * 37, "x\n\ny\t z\r\n", "é𝄞\x00", "▁a▁▁b"]
    texts += ["".join(r.choices(names, k=r.randrange(1, 12))) for _ in range(5000)]
    texts += ["".join(r.choices("abest in  ", k=30)) for _ in range(2000)]
    encoder = pieces.Encoder(tables)
    for _ in range(2):  # the second time all words are known
        assert [ids.tolist() for ids in encoder(texts)] == library.encode(texts)


def test_documents_come_back(spark, data_root, model_file):
    for size in ("sf0.001", "odd"):
        library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        texts = {(r.doc_id, tuple(library.encode(r.text or ""))) for r in spark.read.parquet(f"{data_root}/{size}/documents.parquet").collect()}
        rows = pieces.document_pieces(spark, f"{data_root}/{size}", model_file).collect()
        assert {(r.doc_id, tuple(r.ids or ())) for r in rows} == texts
        assert all(r.same_text for r in rows)


def test_missing_and_unknown_ids(spark, tables):
    texts = [None, "", " lead", "x" * 100_000, "tail \n"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    rows = pieces.decode(pieces.encode(df, tables), tables).orderBy("n").collect()
    assert [r.decoded for r in rows] == texts
    assert pieces.encode(df.limit(0), tables).count() == 0
    odd = spark.createDataFrame([([1, -5, 10**9, tables.bytes[0xFF], None],), (None,)], "ids array<int>")
    assert [r.decoded for r in pieces.decode(odd, tables).collect()] == ["�", None]
