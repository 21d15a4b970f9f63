"""Hard negatives from an inverted multi-index.

Vectors are cut into two halves, each with a codebook of its own; a pair of codes
is a cell.  The score of a query with any vector of a cell is at most the sum of two
half scores: query half times code, plus its length times the radius of the code's
vectors.  A heap visits the cells by falling sums and stops once no cell that is left
can change the result, so results are exact.

The codebooks are fitted on a bounded sample.  All rows are indexed, sorted by cell.
Queries are taken in blocks: each block is searched by every task in its own part of
the index, and the best of all parts are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiograph.llm.whitening import usable
from regiograph.session import Stager

#: Rows that the codebooks are fitted on, at most.
FIT_ROWS = 20_000
#: Codes of each half; the index has as many cells as pairs of them.
CODES = 8
#: Queries that the tasks hold at once (8 MB at 64 dimensions).
QUERY_BLOCK = 16_384
#: Rows of the index that a task searches at once.
INDEX_ROWS = 65_536
#: Positives of an anchor, and negatives of a positive.
POSITIVES = NEGATIVES = 5
#: Negatives score at least so many hundredths of the positive.
LEAST_PERCENT = 80

INDEX_DDL = "id BIGINT, label INT, vector ARRAY<DOUBLE>, cell INT"


def fit_codes(half: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """A codebook by k-means; of fewer rows than codes, the rows themselves."""
    distinct = np.unique(half, axis=0)
    if len(distinct) <= codes:
        return distinct
    random = np.random.default_rng(5)
    centres = distinct[random.choice(len(distinct), codes, replace=False)]
    for _ in range(rounds):
        nearest = assign(half, centres)
        for c in range(codes):
            if (members := half[nearest == c]).size:
                centres[c] = members.mean(axis=0)
    return centres


def assign(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * half @ centres.T, axis=1)


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class Cells:
    """A part of the index in memory: its rows by cell, and a radius for each code."""

    def __init__(self, codes: list[np.ndarray], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, cells: np.ndarray):
        order = np.lexsort((ids, cells))  # equal scores in a cell come by id
        self.ids, self.labels, self.vectors, cells = ids[order], labels[order], vectors[order], cells[order]
        there, starts = np.unique(cells, return_index=True)
        self.spans = dict(zip(there.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(cells)], strict=True), strict=True))
        self.codes, self.cut, self.across = codes, codes[0].shape[1], len(codes[1])
        self.used, self.radii = [], []
        for half, own, centres in ((self.vectors[:, :self.cut], cells // self.across, codes[0]), (self.vectors[:, self.cut:], cells % self.across, codes[1])):
            radius = np.zeros(len(centres))
            np.maximum.at(radius, own, np.sqrt(((half - centres[own]) ** 2).sum(axis=1)))
            self.used.append(np.unique(own))
            self.radii.append(radius)

    def half_bounds(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each query, the most that any row of each code can score in that half."""
        out = []
        for half, centres, radius in zip((queries[:, :self.cut], queries[:, self.cut:]), self.codes, self.radii, strict=True):
            reach = np.sqrt((half ** 2).sum(axis=1))[:, None] * radius
            out.append(half @ centres.T + reach * (1 + 1e-9) + 1e-6)  # more than rounding can take away
        return out

    def visit(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, tuple[int, int]]]:
        """The cells of one query by falling bound, as (bound, span of rows)."""
        one, two = (used[np.argsort(-bounds[used], kind="stable")] for used, bounds in zip(self.used, (first, second), strict=True))
        a, b = first[one].tolist(), second[two].tolist()
        one, two = (one * self.across).tolist(), two.tolist()
        heap = [(-(a[0] + b[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
            if span := self.spans.get(one[i] + two[j]):
                yield -bound, span


def best(found: list[tuple[float, int]], scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[float, int]]:
    """The first k of the pairs (-score, id) found so far and new rows, whose ids rise."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        over = np.flatnonzero(scores > least)
        at = np.concatenate([over, np.flatnonzero(scores == least)[:k - len(over)]])
        scores, ids = scores[at], ids[at]
    return sorted([*found, *zip((-scores).tolist(), ids.tolist(), strict=True)])[:k]


class TopSearch:
    """The best rows of a query's own label, itself left out."""

    schema = "query BIGINT, found BIGINT, score BIGINT"

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.labels, self.vectors, self.k = ids, labels, vectors, k
        self.found: list[list[tuple[float, int]]] = [[] for _ in ids]

    def scan(self, cells: Cells) -> None:
        first, second = cells.half_bounds(self.vectors)
        for q, (own, label, vector) in enumerate(zip(self.ids, self.labels, self.vectors, strict=True)):
            found = self.found[q]
            for bound, (start, end) in cells.visit(first[q], second[q]):
                full = len(found) == self.k
                if full and bound < -found[-1][0]:
                    break
                scores = cells.vectors[start:end] @ vector
                wanted = (cells.labels[start:end] == label) & (cells.ids[start:end] != own)
                if full:
                    wanted &= scores >= -found[-1][0]
                if (at := np.flatnonzero(wanted)).size:
                    found = best(found, scores[at], cells.ids[start:end][at], self.k)
            self.found[q] = found

    def rows(self) -> list[tuple]:
        return [(int(own), i, int(-s)) for own, found in zip(self.ids, self.found, strict=True) for s, i in found]


class WindowSearch:
    """The best rows of other labels within a window of scores under each positive."""

    schema = "query BIGINT, positive_score BIGINT, found BIGINT, score BIGINT"

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, tops: list[list[int]], k: int, percent: int):
        self.ids, self.labels, self.vectors, self.k = ids, labels, vectors, k
        # (highest, lowest, rows found); below zero no score lies within the window.
        self.windows = [[(p, -(-percent * p // 100), []) for p in sorted(set(own), reverse=True) if p >= 0] for own in tops]

    def scan(self, cells: Cells) -> None:
        first, second = cells.half_bounds(self.vectors)
        for q, (label, vector) in enumerate(zip(self.labels, self.vectors, strict=True)):
            windows = self.windows[q]
            if not windows:
                continue
            # The lowest score that still counts, for each window.
            floors = [-found[-1][0] if len(found) == self.k else low for _, low, found in windows]
            least, most = min(floors), windows[0][0]
            for bound, (start, end) in cells.visit(first[q], second[q]):
                if bound < least:
                    break
                scores = cells.vectors[start:end] @ vector
                at = np.flatnonzero((scores >= least) & (scores <= most) & (cells.labels[start:end] != label))
                if not at.size:
                    continue
                scores, ids = scores[at], cells.ids[start:end][at]
                for w, (high, low, found) in enumerate(windows):
                    inside = (scores <= high) & (scores >= floors[w])
                    if inside.any():
                        found[:] = best(found, scores[inside], ids[inside], self.k)
                        if len(found) == self.k:
                            floors[w] = -found[-1][0]
                least = min(floors)

    def rows(self) -> list[tuple]:
        return [(int(own), high, i, int(-s)) for own, windows in zip(self.ids, self.windows, strict=True)
                for high, _, found in windows for s, i in found]


def _searched(index: DataFrame, codes: list[np.ndarray], start: Callable[[], TopSearch | WindowSearch], schema: str) -> DataFrame:
    """Run a search over each part of the index; a task keeps its best rows only."""
    width = sum(c.shape[1] for c in codes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, held, n = start(), [], 0

        def scan() -> None:
            part = pa.Table.from_batches(held).combine_chunks()
            ids, labels, cells = (part.column(c).to_numpy() for c in ("id", "label", "cell"))
            search.scan(Cells(codes, ids, labels, matrix(part.column("vector").combine_chunks(), width), cells))

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if n >= INDEX_ROWS:
                scan()
                held, n = [], 0
        if held:
            scan()
        names = [c.split()[0] for c in schema.split(", ")]
        columns = list(zip(*search.rows(), strict=True)) or [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return index.mapInArrow(run, schema)


def _first(rows: DataFrame, k: int, *group: str) -> DataFrame:
    """The k best of each group, numbered from 1 as ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "found")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = LEAST_PERCENT,
         codes: int = CODES, query_block: int = QUERY_BLOCK) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``rows`` has the columns id BIGINT, label INT and vector, an array of doubles that
    hold whole numbers; scores are inner products, exact up to 2^53.  ``anchor`` marks
    the rows to search for.  An anchor's positives are the other rows of its label with
    the highest scores; the negatives of a positive are those of other labels with the
    highest scores from ``percent`` hundredths of the positive's score up to that score.
    Equal scores are taken by smaller id.  With fewer rows than asked for, all are
    returned; without any there is no row.

    Rows with a NULL take no part, nor do vectors of another length than most.  Rows that
    repeat an id count one by one, but as an anchor an id counts once, with its
    smallest vector."""
    spark = rows.sparkSession
    result = "anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, positive_score BIGINT, negative_score BIGINT"
    stage = Stager(spark, "hard-negatives")
    rows = rows.select("id", "label", "vector", anchor.alias("anchor")).dropna(subset=["id", "label", "vector"])
    usual = rows.groupBy(F.size("vector").alias("width")).count().where("width > 0").orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return spark.createDataFrame([], result)
    width, count = usual["width"], usual["count"]
    rows = rows.where(F.size("vector") == width)

    chance = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 20)) < int(min(1.0, FIT_ROWS / count) * (1 << 20)) + 1
    sample = matrix(rows.where(chance).select("vector").limit(FIT_ROWS).toArrow().column("vector").combine_chunks(), width)
    cut = (width + 1) // 2
    books = [fit_codes(sample[:, :cut], codes), fit_codes(sample[:, cut:], codes)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column("vector"), width)
            cells = assign(v[:, :cut], books[0]) * len(books[1]) + assign(v[:, cut:], books[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], names=[*batch.schema.names, "cell"])

    placed = rows.select("id", "label", "vector").mapInArrow(place, INDEX_DDL)
    index = stage(placed.repartitionByRange("cell", "id").sortWithinPartitions("cell", "id"), "index")

    anchors = stage(rows.where("anchor").groupBy("id").agg(F.min(F.struct("vector", "label")).alias("own"))
                    .select("id", "own.label", "own.vector"), "anchors")
    blocks = -(-anchors.count() // query_block)
    parts = []
    for block in range(blocks):
        # About ``query_block`` anchors: all that the driver and the tasks hold of them.
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids, labels = own.column("id").to_numpy(), own.column("label").to_numpy()
        vectors = matrix(own.column("vector").combine_chunks(), width)
        pairs = stage(_first(_searched(index, books, lambda i=ids, a=labels, v=vectors: TopSearch(i, a, v, positives), TopSearch.schema),
                             positives, "query"), "positives")
        at, tops = {int(x): n for n, x in enumerate(ids)}, [[] for _ in ids]
        for r in pairs.select("query", "score").toLocalIterator():
            tops[at[r.query]].append(r.score)
        found = _searched(index, books, lambda i=ids, a=labels, v=vectors, t=tops: WindowSearch(i, a, v, t, negatives, percent), WindowSearch.schema)
        ranked = _first(found, negatives, "query", "positive_score")
        near = pairs.select("query", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
        parts.append(stage(near.join(ranked, ["query", "positive_score"]).select(
            F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives"))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], result)


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, searched among all of them.

    Entries are taken in steps of 1/256, so scores are whole numbers.  Every seventh
    row gets the next label, so that some neighbours with another label are close."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(F.col("label").isNotNull() & usable(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256).cast("double"))
    return mine(table.select(F.col("vec_id").alias("id"), label.cast("int").alias("label"), steps.alias("vector")), F.col("id") % 100 == 0)
