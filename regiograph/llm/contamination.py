"""Benchmark passages in training documents, found with suffix arrays.

Each task takes its documents in shards of bounded size, builds a suffix array
over the words of a shard and binary-searches every suffix of the benchmark
texts in it.  Each range of equal suffixes is extended to the longest verbatim
matches, which are returned with their places in both texts.

Only suffixes that start with enough words the benchmark knows can match at
all, so the suffix array holds just those.  Documents are never shuffled.  The
benchmark is cut into blocks of bounded size; each block costs one more pass
over the documents.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiograph.llm.batches import free_name, with_text_column

#: Words of an item that must stand together in a document.
WINDOW = 10
#: Characters of benchmark text that one pass searches for.
BLOCK_CHARS = 2_000_000
#: Pairs of places that are extended at a time.
PAIRS = 1 << 20

#: ASCII letters in lower case, digits and all bytes of other characters make
#: words; every other byte parts them.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80
                   else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("passages", T.ArrayType(T.StructType([
        T.StructField("item_id", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("item_start", T.LongType()),
        T.StructField("words", T.LongType()),
    ]))),
])


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case; a missing text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Suffixes:
    """The suffixes of a block of benchmark items, as numbered words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        tokens, self.ids, owner, place, needed = [0], [], [], [], []
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            least = min(window, len(words))
            for i in range(len(words) - least + 1):
                place.append(len(tokens) + i)
                needed.append(least)
                owner.append(len(self.ids))
            self.ids.append((item_id, len(tokens)))
            tokens += [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            tokens.append(0)
        self.tokens = np.array(tokens + [0] * window, np.int32)
        self.place = np.array(place, np.int64)
        self.needed = np.array(needed, np.int64)
        self.owner = np.array(owner, np.int64)
        self.rows = self.tokens[self.place[:, None] + np.arange(window)] if place else None


def _bound(rows: np.ndarray, wanted: np.ndarray, needed: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of all wanted suffixes at once: how many sorted rows come
    before each (``after``: or start with it), by its first ``needed`` words."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(rows), np.int64)
    inside = np.arange(rows.shape[1]) < needed[:, None]
    each = np.arange(len(wanted))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(rows) - 1)
        differs = (rows[middle] != wanted) & inside
        first = differs.argmax(axis=1)
        right = np.where(differs[each, first], rows[middle, first] < wanted[each, first], after)
        low = np.where(open_ & right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def find_in_shard(texts: list[str | None], items: Suffixes, window: int) -> list[dict]:
    """The number of words and the longest matches of each text of a shard."""
    get, parts, lengths = items.vocabulary.get, [np.zeros(1, np.int32)], []
    for text in texts:
        words = words_of(text)
        lengths.append(len(words))
        parts += [np.fromiter(map(get, words, repeat(0)), np.int32, len(words)), parts[0]]
    out = [{"n_words": n, "passages": []} for n in lengths]
    if items.rows is None:
        return out
    tokens = np.concatenate([*parts, np.zeros(window, np.int32)])
    first_word = 1 + np.concatenate([[0], np.cumsum(np.array(lengths, np.int64) + 1)])[:-1]

    unknown = np.flatnonzero(tokens == 0)
    known = np.flatnonzero(tokens)
    run = unknown[np.searchsorted(unknown, known)] - known
    start, run = known[run >= items.needed.min()], run[run >= items.needed.min()]
    if not len(start):
        return out
    columns = np.arange(window)
    rows = np.where(columns < run[:, None], tokens[start[:, None] + columns], 0)
    order = np.lexsort(rows.T[::-1])
    start, rows = start[order], rows[order]
    low = _bound(rows, items.rows, items.needed, False)
    count = _bound(rows, items.rows, items.needed, True) - low

    ends = np.cumsum(count)
    for begin in range(0, int(ends[-1]), PAIRS):
        pair = np.arange(begin, min(begin + PAIRS, int(ends[-1])))
        suffix = np.searchsorted(ends, pair, side="right")
        p = start[low[suffix] + pair - (ends[suffix] - count[suffix])]
        q = items.place[suffix]
        longest = (tokens[p - 1] != items.tokens[q - 1]) | (tokens[p - 1] == 0)
        p, q, suffix = p[longest], q[longest], suffix[longest]
        size = items.needed[suffix].copy()
        growing = np.arange(len(p))
        while len(growing):
            a, b = p[growing] + size[growing], q[growing] + size[growing]
            growing = growing[(tokens[a] == items.tokens[b]) & (tokens[a] != 0)]
            size[growing] += 1
        doc = np.searchsorted(first_word, p, side="right") - 1
        for d, o, at, item_at, n in zip(doc.tolist(), items.owner[suffix].tolist(), p.tolist(), q.tolist(), size.tolist()):
            item_id, item_start = items.ids[o]
            out[d]["passages"].append({"item_id": item_id, "start": at - int(first_word[d]),
                                       "item_start": item_at - item_start, "words": n})
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", name: str = "found",
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add to each document the number of its words and its benchmark passages.

    The new column (``name``, with underscores added if it is taken) holds
    ``n_words`` and ``passages``: item, first word in the document, first word
    in the item and number of words, for every match of ``window`` words or
    more that cannot be made longer.  An item of fewer words must occur whole.
    Words are compared in lower case (A to Z), without punctuation.  A missing
    or empty text has no words and no passages; items without words match
    nothing.  Repeated documents are searched like any other row."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    name = free_name(docs, name)
    found = []
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k)
        suffixes = Suffixes(sorted(map(tuple, block.collect()), key=str), window)
        column = free_name(docs, f"{name}_{k}")
        found.append(column)
        docs = with_text_column(docs, text, column, FOUND,
                                lambda s=suffixes: lambda texts: find_in_shard(texts, s, window))
    whole = F.struct(F.col(f"`{found[0]}`.n_words").alias("n_words"),
                     F.concat(*[F.col(f"`{c}`.passages") for c in found]).alias("passages"))
    return docs.withColumn(name, whole).drop(*found)


def words_hit(passages: Column) -> Column:
    """Words of a document that lie in any passage, overlaps counted once."""
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p["start"].alias("a"), (p["start"] + p["words"]).alias("b"))))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, zero, lambda s, x: F.struct(
        F.greatest(s["end"], x["b"]).alias("end"),
        (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(s["end"], x["a"]))).alias("n")), lambda s: s["n"])


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, **options) -> DataFrame:
    """The documents without any benchmark passage, all columns unchanged."""
    found = free_name(docs, "found")
    marked = find_passages(docs, benchmark, window, name=found, **options)
    return marked.filter(F.size(f"{found}.passages") == 0).drop(found)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its words, those inside benchmark passages, the
    benchmark items that occur in it and the digest of their ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("found.passages", lambda p: p["item_id"])))
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), words_hit(F.col("found.passages")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("found.passages") > 0).alias("contaminated"), F.col("found.passages").alias("passages"))
