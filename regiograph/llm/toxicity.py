"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its words and of their beginnings, hashed.  Beside a
weight for each term, the machine learns a short vector for each; the product of
two vectors is the weight of their pair, so an insult next to a mention of a
group can count for more than both alone.

Spark counts on a bounded sample of labelled documents which terms tell the
classes apart, and scores all documents.  Only the sample's chosen terms reach
the driver, where the machine is fitted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiograph.llm.batches import free_name, with_text_column

#: Labelled documents that the machine is fitted on, at most.
TRAIN_ROWS = 20_000
#: Terms that it knows: those that tell the classes apart best.
TERMS = 2048
#: A term must tell the classes apart so well (log likelihood ratio).
LEAST_GAIN = 6.0
BUCKETS = 1 << 22
#: Lengths of the beginnings of words that count as terms, for inflected words.
STEMS = range(3, 9)
RANK = 8
#: Words whose terms a task remembers.
KNOWN_WORDS = 200_000
STEPS = 400

WORD = re.compile(r"[^\W\d_]+")


def terms_of(word: str) -> list[int]:
    """The hashed terms of a word: the word and its first three to eight letters."""
    terms = [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]
    return [zlib.crc32(t.encode("utf-8", "surrogatepass")) % BUCKETS for t in terms]


def _terms_of_texts(texts: list[str | None]) -> list[list[int]]:
    return [sorted({t for w in set(WORD.findall((text or "").lower())) for t in terms_of(w)}) for text in texts]


class Machine:
    """A fitted factorization machine; ``terms`` are the hashed terms it knows."""

    def __init__(self, terms: np.ndarray, bias: float, weights: np.ndarray, vectors: np.ndarray):
        self.terms, self.bias, self.weights, self.vectors = terms, bias, weights, vectors

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.vectors) ** 2 - (x * x) @ (self.vectors ** 2)).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs

    def scorer(self) -> Callable[[list[str | None]], list[float]]:
        """Scores of whole texts; words seen before are looked up."""
        place = {int(t): i for i, t in enumerate(self.terms)}
        known: dict[str, tuple[int, ...]] = {}

        def score(texts: list[str | None]) -> list[float]:
            if len(known) > KNOWN_WORDS:
                known.clear()
            out = []
            for text in texts:
                found: set[int] = set()
                for word in set(WORD.findall((text or "").lower())):
                    if (at := known.get(word)) is None:
                        at = known[word] = tuple(place[t] for t in terms_of(word) if t in place)
                    if at:
                        found.update(at)
                at = sorted(found)
                v = self.vectors[at]
                pairs = ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum()) / 2
                margin = float(self.bias + self.weights[at].sum() + pairs)
                out.append(float(1 / (1 + np.exp(-np.clip(margin, -30, 30)))))
            return out

        return score


def fit_machine(terms: np.ndarray, x: np.ndarray, y: np.ndarray, steps: int = STEPS, rank: int = RANK,
                rate: float = 0.05, decay: float = 1e-4, batch: int = 1024) -> Machine:
    """Fit by Adam on the logistic loss; ``x`` holds 0 or 1 for each term."""
    random = np.random.default_rng(7)
    prior = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 1e-3
    machine = Machine(terms, float(np.log(prior / (1 - prior))), np.zeros(x.shape[1], np.float32),
                      random.normal(0, 0.01, (x.shape[1], rank)).astype(np.float32))
    if not x.size or y.min() == y.max():
        return machine
    state = [np.zeros_like(p) for p in (np.zeros(1, np.float32), machine.weights, machine.vectors) for _ in range(2)]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(y), min(batch, len(y)))
        xs = x[rows].astype(np.float32)
        sums = xs @ machine.vectors
        error = (1 / (1 + np.exp(-np.clip(machine.margin(xs), -30, 30))) - y[rows]).astype(np.float32) / len(rows)
        slopes = [np.array([error.sum()]), xs.T @ error + decay * machine.weights,
                  xs.T @ (error[:, None] * sums) - machine.vectors * (xs.T @ error)[:, None] + decay * machine.vectors]
        moves = []
        for i, g in enumerate(slopes):
            state[2 * i] = 0.9 * state[2 * i] + 0.1 * g
            state[2 * i + 1] = 0.99 * state[2 * i + 1] + 0.01 * g * g
            moves.append(rate * (state[2 * i] / (1 - 0.9 ** step)) / (np.sqrt(state[2 * i + 1] / (1 - 0.99 ** step)) + 1e-8))
        machine.bias -= float(moves[0][0])
        machine.weights -= moves[1]
        machine.vectors -= moves[2]
    return machine


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          rows: int = TRAIN_ROWS, terms: int = TERMS) -> Machine:
    """Fit a machine on at most ``rows`` labelled documents, picked by a hash of their keys.

    Missing labels are left out, and so are labels of documents that are not
    there.  Without any labelled document, or with one class only, every text
    gets the same score."""
    picked = (labels.filter(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("key"), "key").limit(rows))
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(picked, "key").select("text", "y")
    found = with_text_column(sample, "text", "terms", T.ArrayType(T.IntegerType()), lambda: _terms_of_texts).select("y", "terms").persist()
    n, n1 = found.agg(F.count("y"), F.coalesce(F.sum("y"), F.lit(0))).first()
    if not n or n1 in (0, n):
        found.unpersist()
        return fit_machine(np.zeros(0, np.int64), np.zeros((n, 0), np.uint8), np.full(n, float(n1 > 0)))
    seen = found.select("y", F.explode("terms").alias("term")).groupBy("term").agg(F.count("y").alias("docs"), F.sum("y").alias("hits"))
    gains = seen.select("term", _gain(F.col("docs"), F.col("hits"), n, n1).alias("gain")).filter(F.col("gain") >= LEAST_GAIN)
    chosen = [r.term for r in gains.orderBy(F.desc("gain"), "term").limit(terms).collect()]
    picked = found.select("y", F.array_intersect("terms", F.lit(chosen).cast("array<int>")).alias("terms")).toArrow()
    found.unpersist()
    index = {t: i for i, t in enumerate(chosen)}
    x = np.zeros((picked.num_rows, len(chosen)), np.uint8)
    for i, row in enumerate(picked.column("terms").to_pylist()):
        x[i, [index[t] for t in row]] = 1
    return fit_machine(np.array(chosen), x, picked.column("y").to_numpy().astype(np.float32))


def _gain(docs: Column, hits: Column, n: int, n1: int) -> Column:
    """Likelihood ratio of a term's occurrences in the two classes."""
    def part(seen: Column, of: Column | int, rate: Column | float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (F.lit(of) * rate))).otherwise(0.0)

    n0, rate = n - n1, docs / n
    return (part(hits, n1, rate) + part(docs - hits, n0, rate)
            + part(F.lit(n1) - hits, n1, 1 - rate) + part(F.lit(n0) - docs + hits, n0, 1 - rate))


def score(docs: DataFrame, machine: Machine, text: str = "text", name: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to every row, computed from its whole text.

    Missing and empty texts get the score of a text without known terms."""
    return with_text_column(docs, text, name, T.DoubleType(), machine.scorer)


def held_out(key: Column) -> Column:
    """Documents that are never learned from: a fifth, by checksum of the key."""
    return F.crc32(key.cast("string")) % 5 == 0


def train_on(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit on the labelled documents that are not held out."""
    return train(docs, labels.filter(~held_out(F.col("doc_id"))))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are more likely clean than toxic, columns unchanged."""
    name = free_name(docs, "score")
    return score(docs, train_on(docs, labels), name=name).filter(F.col(name) < 0.5).drop(name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a machine fitted on the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    machine = train_on(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs, machine).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                       (F.col("score") >= 0.5).cast("int").alias("predicted"))
