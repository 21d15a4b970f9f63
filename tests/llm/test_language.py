"""Language ids: slopes against differences, windows against whole reading, held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from regiograph.llm import language
from regiograph.llm.language import Network, fit, held_out, label, train


def words(random, letters, n):
    return " ".join("".join(random.choice(list(letters), random.integers(2, 7))) for _ in range(n))


def test_slopes_match_differences():
    random = np.random.default_rng(0)
    network = Network(["a", "b", "c"], hidden=4)
    network.inputs, network.states, network.outputs, network.bias = (w.astype(float) for w in network.weights)
    text, langs = random.integers(0, 9, (5, 7)).astype(np.uint8), random.integers(0, 3, 5)
    _, slopes = network.slopes(text, langs)
    for weight, slope in zip(network.weights, slopes, strict=True):
        for _ in range(6):
            at = tuple(int(random.integers(0, min(n, 9))) for n in weight.shape)
            held, sides = weight[at], []
            for move in (1e-3, -1e-3):
                weight[at] = held + move
                sides.append(network.slopes(text, langs)[0])
            weight[at] = held
            assert abs((sides[0] - sides[1]) / 2e-3 - slope[at]) < 1e-4


def test_windows_match_a_plain_network():
    """Every byte is read, and a text's result does not depend on its neighbours."""
    random = np.random.default_rng(1)
    network = Network(["x", "y"], hidden=5)
    network.outputs *= 20

    def plain(data):
        total = np.zeros(2)
        for start in range(0, len(data), language.WINDOW):
            part = data[start:start + language.WINDOW]
            said = np.zeros((len(part), 2)) + network.bias
            for d in range(2):
                h = np.zeros(5)
                for t in range(len(part)) if d == 0 else reversed(range(len(part))):
                    x, s = network.inputs[d, part[t]], h @ network.states[d]
                    z, r = (1 / (1 + np.exp(-(x[i:i + 5] + s[i:i + 5]))) for i in (0, 5))
                    h = z * h + (1 - z) * np.tanh(x[10:] + r * s[10:])
                    said[t] += h @ network.outputs[d]
            e = np.exp(said)
            total += (e / e.sum(axis=1, keepdims=True)).sum(axis=0)
        return total / len(data)

    texts = ["a", words(random, "abcé", 90), "", None, "b" * language.WINDOW, words(random, "xyz", 200)]
    got = network.labeller()(texts)
    for text, found in zip(texts, got, strict=True):
        if not text:
            assert found is None
            continue
        expected = plain(text.encode())
        assert found["lang"] == ["x", "y"][int(expected.argmax())] and abs(found["score"] - expected.max()) < 1e-4


def test_learns_made_up_languages_and_odd_rows(spark):
    random = np.random.default_rng(2)
    letters = {"aa": "abcde ", "bb": "defgh", "cc": "ghiab"}
    rows = [(i, words(random, letters[lang], int(random.integers(3, 60))), lang, "own")
            for i, lang in enumerate(random.choice(list(letters), 400, p=[0.8, 0.1, 0.1]))]
    rows += [(1000, None, "aa", "own"), (1001, "", "bb", "own"), (1002, "12 + 3!", "cc", "own"), (1003, "fgh " * 30_000, None, None), (None, "abc", None, "own")]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, lang STRING, score STRING")
    network = train(docs.where(~held_out(F.col("doc_id"))), rows=300)
    got = {r.doc_id: r for r in label(docs, network).collect()}
    assert len(got) == len(rows) and network.langs == ["aa", "bb", "cc"]
    test = [r for r in got.values() if r.doc_id is not None and r.doc_id < 1000 and r.doc_id in {x.doc_id for x in docs.where(held_out(F.col("doc_id"))).collect()}]
    assert len(test) > 50 and np.mean([r.lang == r.lang_pred for r in test]) > 0.95
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert got[1003].lang_pred == "bb" and 0 < got[1003].score <= 1 and got[None].lang_pred in network.langs


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "abc", None), (2, "12", "aa")], "doc_id INT, text STRING, lang STRING")
    assert train(docs) is None and train(docs.limit(0)) is None
    assert [(r.lang_pred, r.score) for r in label(docs, None).collect()] == [("und", 0.0)] * 2
    only = fit(["abc"], ["aa"])
    assert [r.lang_pred for r in label(docs, only).orderBy("doc_id").collect()] == ["aa", "und"]
    assert label(docs.limit(0), only).collect() == []
