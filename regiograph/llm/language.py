"""Language of a text by a bidirectional gated recurrent network over its bytes.

One network reads the UTF-8 bytes forwards, another backwards.  Their states at a
byte give it a probability for each language; a text has the mean of its bytes.
Texts are read in windows of a fixed number of bytes, counted from their start, so
all windows of a slice run side by side and a text of any length is read whole.

The networks are trained in numpy, by backpropagation through time, on pieces of a
bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiograph.llm.batches import free_name, with_text_column

#: Labelled texts that the networks are trained on, about, in equal shares for all languages.
TRAIN_ROWS = 6_000
#: The most common languages are learned, at most so many.
LANGUAGES = 64
#: Pieces of each sampled text, and their length in characters.
PIECES, PIECE = 4, 160
#: Bytes that the networks read before they start afresh.
WINDOW = 128
#: Windows that run side by side.
LANES = 2048
HIDDEN = 12
STEPS = 320
UNKNOWN = "und"

KIND = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Weights of both directions (first axis): three gates of byte and state weights
    (update, reset, candidate), and what each state says for each language."""

    def __init__(self, langs: list[str], hidden: int = HIDDEN, seed: int = 3):
        random = np.random.default_rng(seed)
        self.langs = langs
        self.inputs = random.normal(0, 0.3, (2, 256, 3 * hidden)).astype(np.float32)
        self.states = random.normal(0, 0.5 / np.sqrt(hidden), (2, hidden, 3 * hidden)).astype(np.float32)
        self.outputs = random.normal(0, 0.1, (2, hidden, len(langs))).astype(np.float32)
        self.bias = np.zeros(len(langs), np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.outputs, self.bias]

    def slopes(self, text: np.ndarray, langs: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Loss and its slope by each weight, over equally long pieces (one in each row)
        whose every byte is labelled with the piece's language."""
        n, length = text.shape
        hidden = self.states.shape[1]
        way = np.arange(2)[:, None]
        read = np.stack([text, text[:, ::-1]])  # the second network starts at the end
        state = np.zeros((2, n, hidden), np.float32)
        past, gates = [], []
        for t in range(length):
            x, s = self.inputs[way, read[:, :, t]], state @ self.states
            z, r = _sigmoid(x[..., :hidden] + s[..., :hidden]), _sigmoid(x[..., hidden:2 * hidden] + s[..., hidden:2 * hidden])
            c = np.tanh(x[..., 2 * hidden:] + r * s[..., 2 * hidden:])
            past.append(state)
            gates.append((z, r, c, s[..., 2 * hidden:]))
            state = c + z * (state - c)
        states = np.stack([*past[1:], state], axis=2)  # network, piece, step, unit
        logits = states[0] @ self.outputs[0] + states[1][:, ::-1] @ self.outputs[1] + self.bias
        logits -= logits.max(axis=2, keepdims=True)
        error = np.exp(logits)
        error /= error.sum(axis=2, keepdims=True)
        loss = -float(np.log(error[np.arange(n), :, langs] + 1e-9).mean())
        error[np.arange(n), :, langs] -= 1
        error /= n * length
        errors = np.stack([error, error[:, ::-1]])
        flat = errors.reshape(2, n * length, -1)
        out = states.reshape(2, n * length, hidden).transpose(0, 2, 1) @ flat
        back = (flat @ self.outputs.transpose(0, 2, 1)).reshape(2, n, length, hidden)
        inputs, weights = np.zeros_like(self.inputs), np.zeros_like(self.states)
        by_byte = np.empty((2, length, n, 3 * hidden), np.float32)
        later = np.zeros_like(state)
        for t in reversed(range(length)):
            z, r, c, s = gates[t]
            d = back[:, :, t] + later
            dc = d * (1 - z) * (1 - c * c)
            dz = d * (past[t] - c) * z * (1 - z)
            dr = dc * s * r * (1 - r)
            by_byte[:, t] = np.concatenate([dz, dr, dc], axis=2)
            by_state = np.concatenate([dz, dr, dc * r], axis=2)
            weights += past[t].transpose(0, 2, 1) @ by_state
            later = d * z + by_state @ self.states.transpose(0, 2, 1)
        for d in range(2):
            order = np.argsort(read[d].T, axis=None, kind="stable")
            seen, firsts = np.unique(read[d].T.ravel()[order], return_index=True)
            inputs[d, seen] = np.add.reduceat(by_byte[d].reshape(length * n, -1)[order], firsts)
        return loss, [inputs, weights, out, error.sum(axis=(0, 1))]

    def labeller(self) -> Callable[[list[str | None]], list[dict | None]]:
        """The most likely language of whole texts and its mean probability."""
        hidden = self.states.shape[1]
        # A matrix for each gate, so that every step works on contiguous memory.
        cut = [slice(i * hidden, (i + 1) * hidden) for i in range(3)]
        # sigmoid(x) is (tanh(x / 2) + 1) / 2: the halves go into the weights.
        inputs = [[np.ascontiguousarray(self.inputs[d][:, c] * np.float32(h)) for c, h in zip(cut, (0.5, 0.5, 1), strict=True)] for d in range(2)]
        states = [[np.ascontiguousarray(self.states[d][:, c] * np.float32(0.5)) for c in cut] for d in range(2)]
        ones = np.ones((len(self.langs),) * 2, np.float32)

        def step(d: int, read: np.ndarray, h: np.ndarray, room: np.ndarray) -> None:
            """Take the states ``h`` on by one byte each, in place."""
            z, r, c, s = room[:, :len(h)]
            for gate, out in enumerate((z, r, c)):
                inputs[d][gate].take(read, axis=0, out=out, mode="clip")
            z += np.matmul(h, states[d][0], out=s)
            r += np.matmul(h, states[d][1], out=s)
            np.tanh(z, out=z)
            np.tanh(r, out=r)
            r += 1
            r *= np.matmul(h, states[d][2], out=s)
            c += r
            np.tanh(c, out=c)
            z += 1
            z *= 0.5
            h -= c
            h *= z
            h += c

        def probabilities(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            """Summed probabilities of the bytes of each window; longer windows come first."""
            longest, n = int(lengths[0]), len(starts)
            text = data.take(starts + np.arange(longest)[:, None], mode="clip").astype(np.intp)
            active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # windows that reach so far
            room, state = np.empty((4, n, hidden), np.float32), np.zeros((n, hidden), np.float32)
            ahead = []  # what the forward network says at each place
            for t in range(longest):
                h = state[:active[t]]
                step(0, text[t, :len(h)], h, room)
                ahead.append(h @ self.outputs[0] + self.bias)
            total, state = np.zeros((n, len(self.langs)), np.float32), np.zeros((n, hidden), np.float32)
            for t in reversed(range(longest)):
                h = state[:active[t]]
                step(1, text[t, :len(h)], h, room)
                said = ahead.pop()
                said += h @ self.outputs[1]
                np.exp(np.clip(said, -60, 60, out=said), out=said)
                said /= said @ ones
                total[:len(h)] += said
            return total

        def label(texts: list[str | None]) -> list[dict | None]:
            whole = [(t or "").encode("utf-8", "replace") for t in texts]
            data = np.frombuffer(b"".join(whole), np.uint8)
            sizes = np.array([len(t) for t in whole], np.int64)
            first = np.cumsum(sizes) - sizes
            count = -(-sizes // WINDOW)
            owner = np.repeat(np.arange(len(texts)), count)
            inside = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
            lengths = np.minimum(sizes[owner] - inside, WINDOW)
            total = np.zeros((len(texts), len(self.langs)))
            for at in range(0, len(owner), LANES):
                lanes = at + np.argsort(-lengths[at:at + LANES], kind="stable")
                np.add.at(total, owner[lanes], probabilities(data, first[owner[lanes]] + inside[lanes], lengths[lanes]))
            pick = total.argmax(axis=1)
            return [{"lang": self.langs[p], "score": float(min(total[i, p] / sizes[i], 1.0))} if sizes[i] else None for i, p in enumerate(pick)]

        return label


def fit(pieces: list[str], langs: list[str], steps: int = STEPS, batch: int = 128, length: int = 64, rate: float = 0.01) -> Network:
    """Train a network by Adam on random windows of labelled pieces of text, as many
    of each language."""
    names = sorted(set(langs))
    network = Network(names)
    if len(names) < 2:
        return network
    random = np.random.default_rng(17)
    by_lang = [[] for _ in names]
    for piece, lang in zip(pieces, langs, strict=True):
        data = np.frombuffer(piece.encode("utf-8", "replace"), np.uint8)
        if data.size:
            by_lang[names.index(lang)].append(np.resize(data, max(len(data), length)))  # a short piece repeats
    by_lang = [own or [np.full(length, 32, np.uint8)] for own in by_lang]
    state = [np.zeros_like(w) for w in network.weights for _ in range(2)]
    for step in range(1, steps + 1):
        drawn = random.integers(0, len(names), batch)
        rows = []
        for lang in drawn:
            piece = by_lang[lang][random.integers(len(by_lang[lang]))]
            start = random.integers(len(piece) - length + 1)
            rows.append(piece[start:start + length])
        _, slopes = network.slopes(np.stack(rows), drawn)
        pace = rate * min(1.0, 3 * (1 - step / (steps + 1)))
        for i, (weight, slope) in enumerate(zip(network.weights, slopes, strict=True)):
            state[2 * i] = 0.9 * state[2 * i] + 0.1 * slope
            state[2 * i + 1] = 0.99 * state[2 * i + 1] + 0.01 * slope * slope
            weight -= pace * (state[2 * i] / (1 - 0.9 ** step)) / (np.sqrt(state[2 * i + 1] / (1 - 0.99 ** step)) + 1e-8)
    return network


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", rows: int = TRAIN_ROWS) -> Network | None:
    """Train on about ``rows`` labelled texts with a letter, picked by a hash of their keys.

    Each is seen through pieces from all over it.  Rows without text, letter or language
    are left out; without any labelled row the result is None."""
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    # One row for each language, the most common ones.
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    if not counts:
        return None
    share = max(rows // len(counts), 1)
    rates = F.create_map(*[F.lit(x) for r in counts for x in (r.lang, min(1.0, share / r["count"]))])
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(chance < F.coalesce(F.try_element_at(rates, F.col("lang")), F.lit(0.0)))
    room = F.greatest(F.length("text") - PIECE, F.lit(0)) + 1
    starts = F.array(*[F.pmod(F.xxhash64("key", F.lit(i)), room).cast("int") + 1 for i in range(PIECES)])
    pieces = sample.select("key", "lang", F.transform(starts, lambda s: F.substring("text", s, F.lit(PIECE))).alias("pieces"))
    found = sorted(pieces.limit(2 * rows + len(counts)).toArrow().to_pylist(), key=lambda r: (str(r["key"]), r["lang"], r["pieces"]))
    cut = [(p, r["lang"]) for r in found for p in r["pieces"]]
    return fit([p for p, _ in cut], [x for _, x in cut]) if cut else None


def label(docs: DataFrame, network: Network | None, text: str = "text", name: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the most likely language of each whole text and its probability.

    Texts that are missing or have no letter are ``und`` with score 0, and so is every
    text if there is no network.  Columns named like the new ones are replaced."""
    docs = docs.drop(*{name, score} - {text})
    if network is None:
        return docs.withColumns({name: F.lit(UNKNOWN), score: F.lit(0.0)})
    found = free_name(docs, "found")
    known = has_letter(F.col(text)) & F.col(f"{found}.lang").isNotNull()
    return (with_text_column(docs, text, found, KIND, network.labeller)
            .withColumns({name: F.when(known, F.col(f"{found}.lang")).otherwise(UNKNOWN), score: F.when(known, F.col(f"{found}.score")).otherwise(0.0)})
            .drop(found))


def held_out(key: Column) -> Column:
    """Documents that are never learned from: a fifth, by checksum of the key."""
    return F.crc32(key.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a network trained on those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = train(docs.where(~held_out(F.col("doc_id"))))
    return label(docs.select("doc_id", "text"), network).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
