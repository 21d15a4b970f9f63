"""Encoding to SentencePiece ids and back, with suffix arrays.

The different words of a batch of texts are joined into one string.  Its suffixes
are sorted once, and a binary search finds every place of every piece of the
vocabulary.  These places are the edges of a graph over the characters of the
words.  Sorted by where they end, they are relaxed in one sweep: at each
character exactly one piece can follow what stands before it, since the merge
rules would leave the border between the two.  So the ids are those that merging
pairs in order of rank gives.

A model file is only read on the driver; the tasks get its tables.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiograph.llm.batches import free_name, with_text_column

SPACE = "▁"  # stands for a blank in the pieces
#: Characters of new words that are indexed at a time, unless one word is longer.
BATCH_CHARS = 1 << 18
#: Words whose ids a task remembers.
KNOWN_WORDS = 300_000
#: Characters of text that are cut into words at a time, unless one text is longer.
TEXT_CHARS = 1 << 21
#: Rows that are decoded at a time.
ROWS = 500
NEVER = 1 << 30


class PieceTables:
    """Pieces, their merge order and the merges that make them, from a BPE model."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        self.unknown = model.unk_id()
        normal = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        names = {model.id_to_piece(i): i for i in normal}
        # Characters that only occur inside of pieces take part in merges too.
        extra = sorted({c for n in names for c in n} - set(names))
        self.size = model.get_piece_size()
        self.names = names | {c: self.size + k for k, c in enumerate(extra)}
        order = sorted(names, key=lambda n: (-model.get_score(names[n]), names[n]))
        total = self.size + len(extra)
        self.rank = np.full(total + 1, -1, np.int64)
        self.left, self.right = np.full(total + 1, -1, np.int64), np.full(total + 1, -1, np.int64)
        ranks = {n: r for r, n in enumerate(order)}
        merges = []
        for name in order:
            if len(name) > 1:
                made = self._last_merge(name, ranks)
                i = self.names[name]
                if made:
                    self.rank[i], self.left[i], self.right[i] = ranks[name], self.names[made[0]], self.names[made[1]]
                else:
                    self.rank[i] = NEVER  # other merges always come first
                merges += [(self.names[name[:k]] * (total + 1) + self.names[name[k:]], ranks[name])
                           for k in range(1, len(name)) if name[:k] in self.names and name[k:] in self.names]
        merges.sort()
        self.pair, self.pair_rank = (np.array(x, np.int64) for x in (zip(*merges) if merges else ((), ())))
        self.total = total
        # Where no piece goes on, texts can be cut: before blanks, and around these.
        self.free = "".join(c for c in "\n\t\r" if not any(c in n for n in names if len(n) > 1))
        self.by_word = not any(SPACE in n.lstrip(SPACE) for n in names)
        self.decoded = {i: n.replace(SPACE, " ").encode() for n, i in names.items()} | {i: bytes([b]) for b, i in self.bytes.items()}

    @staticmethod
    def _last_merge(name: str, ranks: dict[str, int]) -> tuple[str, str] | None:
        """The two parts that merging in order of rank leaves last, if it makes the piece."""
        parts = list(name)
        while len(parts) > 2:
            least = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if least[0] == NEVER:
                return None
            parts[least[1]:least[1] + 2] = [parts[least[1]] + parts[least[1] + 1]]
        return tuple(parts)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between pieces ``a`` and ``b``.

        The merges beside the border are undone from the last to the first.  If
        two parts that stood there could have merged before the next merge took
        one of them away, the border would be gone."""
        a, b, good = a.copy(), b.copy(), np.ones(len(a), bool)
        # A part stands until the merge of this rank takes it away.
        until = np.full(len(a), NEVER, np.int64)
        by_right = np.zeros(len(a), bool)  # that merge lies right of the border
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * (self.total + 1) + y
            at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
            rank = np.where(self.pair[at] == key, self.pair_rank[at], NEVER)
            # Of merges of one rank the left one comes first.
            lost = (rank < until[open_]) | ((rank == until[open_]) & (rank < NEVER) & by_right[open_])
            good[open_[lost]] = False
            ends = lost | ((self.left[x] < 0) & (self.left[y] < 0))
            open_, x, y = open_[~ends], x[~ends], y[~ends]
            undo_left = self.rank[x] > self.rank[y]
            until[open_] = np.where(undo_left, self.rank[x], self.rank[y])
            by_right[open_] = ~undo_left
            a[open_] = np.where(undo_left, self.right[x], x)
            b[open_] = np.where(undo_left, y, self.left[y])
        return good


class Encoder:
    """Ids of texts; the ids of words seen before are looked up."""

    def __init__(self, tables: PieceTables):
        self.t = tables
        usable = [(n, i) for n, i in tables.names.items() if tables.rank[i] < NEVER]
        letters = sorted({c for n, _ in usable for c in n})
        self.code = np.zeros(0x110000, np.uint16)
        self.code[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.longest = max(len(n) for n, _ in usable)
        self.piece_id = np.array([i for _, i in usable], np.int64)
        self.piece_chars = np.array([len(n) for n, _ in usable], np.int64)
        padded = "".join(n.ljust(self.longest, "\0") for n, _ in usable)
        codes = self.code[np.frombuffer(padded.encode("utf-32-le"), np.uint32)].reshape(-1, self.longest)
        self.low = self._keys(codes)
        filled = np.where(np.arange(self.longest) < self.piece_chars[:, None], codes, 0xFFFF)
        self.high = self._keys(filled.astype(np.uint16))
        free = tables.free
        self.cut = re.compile(f"[{free}]| *[^ {free}]+| +" if free else " *[^ ]+| +") if tables.by_word else re.compile(".+", re.S)
        self.words: dict[str, int] = {}
        self.ids, self.start = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        """Rows of character codes as byte strings that sort alike."""
        return np.ascontiguousarray(codes.astype(">u2")).view(f"S{2 * self.longest}").ravel()

    def _edges(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and numbers of all pieces in a string of code points."""
        codes = np.concatenate([self.code[points], np.zeros(self.longest, np.uint16)])
        suffixes = self._keys(np.lib.stride_tricks.sliding_window_view(codes, self.longest)[:len(points)])
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.low), np.searchsorted(suffixes, self.high, side="right")
        count = np.maximum(high - low, 0)
        piece = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        return order[low[piece] + within], piece

    def _encode_words(self, words: list[str]) -> None:
        """Add the ids of new words to the tables."""
        t = self.t
        lengths = np.array([len(w) for w in words], np.int64)
        points = np.frombuffer("\0".join([*words, ""]).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), np.uint32)
        first = np.cumsum(lengths + 1) - lengths - 1
        start, piece = self._edges(points)
        token, end = self.piece_id[piece], start + self.piece_chars[piece]
        # Each character that is no piece is an edge by itself and merges with nothing.
        lone = np.ones(len(points), bool)
        lone[start[end == start + 1]] = False
        lone[first + lengths] = False
        lone = np.flatnonzero(lone)
        start, end = np.concatenate([start, lone]), np.concatenate([end, lone + 1])
        token = np.concatenate([token, np.full(len(lone), t.total)])

        begin = np.repeat(first, lengths + 1)
        order = np.argsort(end - begin[start], kind="stable")
        start, end, token = start[order], end[order], token[order]
        steps = np.flatnonzero(np.diff(end - begin[start], prepend=0, append=-1))
        last = np.full(len(points) + 1, -1, np.int64)
        begins = np.zeros(len(points) + 1, bool)
        begins[first] = True
        for i, j in zip(steps[:-1], steps[1:]):
            s, e, x = start[i:j], end[i:j], token[i:j]
            before = last[s]
            good = begins[s] | (before >= 0)
            check = np.flatnonzero(good & ~begins[s])
            good[check] = t.stay_apart(before[check], x[check])
            last[e[good]] = x[good]
        width = np.ones(t.total + 1, np.int64)
        width[self.piece_id] = self.piece_chars
        on_path = np.zeros(len(points) + 1, bool)
        at = first + lengths
        while len(at):
            on_path[at] = True
            at = at - width[last[at]]
            at = at[~begins[at]]
        ends = np.flatnonzero(on_path)
        ids, word = last[ends], np.searchsorted(first, ends - 1, side="right") - 1
        odd = np.flatnonzero(ids >= t.size)
        if len(odd):
            spelled = {p: self._spelled(int(p)) for p in np.unique(points[ends[odd] - 1])}
            size = np.ones(len(ids), np.int64)
            size[odd] = [len(spelled[p]) for p in points[ends[odd] - 1]]
            put = np.cumsum(size) - size
            ids, word = np.repeat(ids, size), np.repeat(word, size)
            for n, p in zip(put[odd], points[ends[odd] - 1]):
                ids[n:n + len(spelled[p])] = spelled[p]
        counts = np.bincount(word, minlength=len(words))
        self.words.update(zip(words, range(len(self.start) - 1, len(self.start) - 1 + len(words))))
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def _spelled(self, point: int) -> list[int]:
        """A character without a piece, as byte pieces or as the unknown piece."""
        found = [self.t.bytes.get(b) for b in chr(point).encode("utf-8", "surrogatepass")]
        return [self.t.unknown] if None in found else found

    def __call__(self, texts: list[str | None]) -> list[np.ndarray | None]:
        out, part, chars = [], [], 0
        for text in texts:
            part.append(text)
            chars += len(text or "")
            if chars > TEXT_CHARS:
                out += self._encode(part)
                part, chars = [], 0
        return out + self._encode(part)

    def _encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        if len(self.words) > KNOWN_WORDS:
            self.words, self.ids, self.start = {}, np.zeros(0, np.int32), np.zeros(1, np.int64)
        cut = [self.cut.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        new, chars = [], 0
        for word in {w: None for words in cut for w in words if w not in self.words}:
            new.append(word)
            chars += len(word)
            if chars > BATCH_CHARS:
                self._encode_words(new)
                new, chars = [], 0
        if new:
            self._encode_words(new)
        out = []
        for text, words in zip(texts, cut):
            at = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
            begin, count = self.start[at], self.start[at + 1] - self.start[at]
            into = np.cumsum(count)
            places = np.arange(into[-1] if len(into) else 0) + np.repeat(begin - into + count, count)
            out.append(None if text is None else self.ids[places])
        return out


def encode(docs: DataFrame, tables: PieceTables, text: str = "text", name: str = "ids") -> DataFrame:
    """Add the ids of each text, as merging in order of rank gives them.

    An empty text has no ids, a missing text has NULL.  The new column's name gets
    underscores if it is taken."""
    return with_text_column(docs, text, free_name(docs, name), T.ArrayType(T.IntegerType()), lambda: Encoder(tables))


def decode(rows: DataFrame, tables: PieceTables, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that each list of ids stands for; NULL for a missing list.

    Control pieces and ids that the model lacks stand for nothing, bytes that are
    no UTF-8 for the replacement character.  Encoded texts come back whole, but
    for the sign that stands for blanks inside of pieces: it becomes a blank."""
    spelled = [tables.decoded.get(i, b"") for i in range(tables.size)] + [b""]
    schema = T.StructType([*rows.schema.fields, T.StructField(name, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = pa.array(spelled, pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                lists = part.column(ids)
                flat = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                known = np.where((flat >= 0) & (flat < len(spelled) - 1), flat, len(spelled) - 1)
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))])
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts.take(pa.array(known)))
                texts = [t.decode("utf-8", "replace").removeprefix(" ") if there else None
                         for t, there in zip(pc.binary_join(pieces, b"").to_pylist(), lists.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(run, schema)


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as ids, and whether decoding them gives its text again."""
    tables = PieceTables(model_file or default_model())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, tables), tables).select(
        "doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_ids"), F.col("decoded").eqNullSafe(F.col("text")).alias("same_text"))
