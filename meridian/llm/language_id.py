"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes forwards and backwards, gives every position a
distribution over the languages, and a text's distribution is the mean over all its
positions.  Training is backpropagation through time in numpy, with Adam, on windows of
a bounded sample of labelled texts: at most ``SAMPLE_TEXTS`` per language, drawn by a
hash of the document id.  Prediction covers every byte of every text: texts are cut
into windows that start from a zero state and run side by side.

Training uses texts with a language whose id hash is not held out; rows without an id
count as held out.  Null texts and texts without a letter are ``und`` with score 0, as is
everything when nothing could be learned.  Repeated rows get equal results, and other
columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.ranking import top_k_per_group
from meridian.sources.tables import read_table

UNKNOWN = "und"
HIDDEN = 8
SAMPLE_TEXTS, WINDOWS_A_TEXT = 400, 6
TRAIN_BYTES, READ_BYTES = 64, 128
EPOCHS, BATCH, RATE = 4, 256, 0.02
WINDOWS_A_BATCH = 4096
LEAST_SCORE = 0.4


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """One gated recurrent layer: a byte's input terms, and recurrent weights of gates and candidate."""

    gate_in: np.ndarray
    new_in: np.ndarray
    gate: np.ndarray
    new: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator, hidden: int) -> Direction:
        def draw(rows: int, columns: int, scale: float) -> np.ndarray:
            return (rng.standard_normal((rows, columns)) * scale).astype(np.float32)

        return cls(draw(256, 2 * hidden, 0.3), draw(256, hidden, 0.3), draw(hidden, 2 * hidden, hidden**-0.5),
                   draw(hidden, hidden, hidden**-0.5))

    def states(self, data: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
        """Hidden state after each step of ``data`` (steps x windows)."""
        hidden = len(self.new)
        h = np.zeros((data.shape[1], hidden), np.float32)
        for step in data:
            gates = sigmoid(self.gate_in.take(step, 0) + h @ self.gate)
            update, reset = gates[:, :hidden], gates[:, hidden:]
            recurrent = h @ self.new
            candidate = np.tanh(self.new_in.take(step, 0) + reset * recurrent)
            if keep is not None:
                keep.append((h, gates, recurrent, candidate))
            h = candidate + update * (h - candidate)
            yield h

    def gradient(self, data: np.ndarray, kept: list, outer: np.ndarray) -> Direction:
        """Backpropagation through time; ``outer`` is the loss gradient at each step's state."""
        hidden = len(self.new)
        total = Direction(*[np.zeros_like(w) for w in vars(self).values()])
        carried = np.zeros_like(outer[0])
        for step, (h, gates, recurrent, candidate), own in zip(data[::-1], kept[::-1], outer[::-1], strict=True):
            carried = carried + own
            update, reset = gates[:, :hidden], gates[:, hidden:]
            d_new = carried * (1 - update) * (1 - candidate**2)
            d_gates = np.concatenate([carried * (h - candidate), d_new * recurrent], axis=1) * gates * (1 - gates)
            np.add.at(total.gate_in, step, d_gates)
            np.add.at(total.new_in, step, d_new)
            total.gate += h.T @ d_gates
            total.new += h.T @ (d_new * reset)
            carried = carried * update + d_gates @ self.gate.T + (d_new * reset) @ self.new.T
        return total


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], hidden: int = HIDDEN, seed: int = 7) -> LanguageModel:
        rng = np.random.default_rng(seed)
        return cls(languages, Direction.fresh(rng, hidden), Direction.fresh(rng, hidden),
                   (rng.standard_normal((2 * hidden, len(languages))) * 0.3).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [*vars(self.forward).values(), *vars(self.backward).values(), self.out, self.bias]

    def positions(self, data: np.ndarray) -> np.ndarray:
        """Language distribution at every position: steps x windows x languages."""
        hidden = len(self.out) // 2
        scores = np.empty((*data.shape, len(self.languages)), np.float32)
        for at, h in enumerate(self.forward.states(data)):
            np.matmul(h, self.out[:hidden], out=scores[at])
        for at, h in enumerate(self.backward.states(data[::-1])):
            scores[-1 - at] += h @ self.out[hidden:]
        return softmax(scores + self.bias)

    def gradients(self, data: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy over all positions."""
        kept: tuple[list, list] = ([], [])
        ahead = np.stack(list(self.forward.states(data, kept[0])))
        behind = np.stack(list(self.backward.states(data[::-1], kept[1])))[::-1]
        states = np.concatenate([ahead, behind], axis=2)
        error = softmax(states @ self.out + self.bias)
        error[:, np.arange(len(label)), label] -= 1
        error /= data.size
        outer = error @ self.out.T
        hidden = outer.shape[2] // 2
        own = [*vars(self.forward.gradient(data, kept[0], outer[..., :hidden])).values(),
               *vars(self.backward.gradient(data[::-1], kept[1], outer[::-1, :, hidden:])).values()]
        return [*own, np.tensordot(states, error, ((0, 1), (0, 1))), error.sum(axis=(0, 1))]


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def train(windows: list[bytes], labels: list[str], epochs: int = EPOCHS, seed: int = 7) -> LanguageModel | None:
    """Fit the network on equally long byte windows; None without any."""
    if not windows:
        return None
    languages = sorted(set(labels))
    model, rng = LanguageModel.fresh(languages), np.random.default_rng(seed)
    data = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1)
    target = np.searchsorted(languages, labels)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
    steps, total = 0, epochs * -(-len(data) // BATCH)
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(data)), -(-len(data) // BATCH)):
            steps += 1
            rate = RATE * (1 - 0.95 * steps / total) * (1 - 0.999**steps) ** 0.5 / (1 - 0.9**steps)
            gradients = model.gradients(np.ascontiguousarray(data[some].T), target[some])
            for weight, gradient, (mean, square) in zip(model.weights(), gradients, moments, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                weight -= rate * mean / (np.sqrt(square) + 1e-8)
    return model


def pooled(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Mean distribution over all bytes of each non-empty text."""
    encoded = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t in texts]
    sizes = np.fromiter(map(len, encoded), "i8", len(encoded))
    counts = -(-sizes // READ_BYTES)
    total = np.zeros((len(texts), len(model.languages)))
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    for low in range(0, len(owner), WINDOWS_A_BATCH):
        own, at = owner[low:low + WINDOWS_A_BATCH], place[low:low + WINDOWS_A_BATCH] * READ_BYTES
        filled = np.minimum(sizes[own] - at, READ_BYTES)
        data = np.full((len(own), READ_BYTES), 32, np.uint8)
        for row, (text, begin, n) in enumerate(zip(own, at, filled, strict=True)):
            data[row, :n] = encoded[text][begin:begin + n]
        labelled = model.positions(np.ascontiguousarray(data.T))
        labelled[np.arange(READ_BYTES)[:, None] >= filled] = 0
        np.add.at(total, own, labelled.sum(axis=0))
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, told by their id, takes no part in training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def learned(docs: DataFrame, texts: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Train on at most ``texts`` labelled documents of each language."""
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "lang")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    # Twice the quota by hash before ranking, so a frequent language isn't sorted to draw a few texts.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 2 * texts / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    few = labelled.where(draw / (1 << 30) <= share[F.col("lang")])
    chosen = top_k_per_group(few, ["lang"], [draw, F.col("doc_id")], texts, "_rank").select("doc_id").distinct()
    sample = docs.join(F.broadcast(chosen), "doc_id").where(F.length("text") > 0)  # bounded by texts per language
    spread = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS_A_TEXT - 1)), lambda i: F.substr(
        "text", (i * F.greatest(F.length("text") - TRAIN_BYTES, F.lit(0)) / WINDOWS_A_TEXT).cast("int") + 1,
        F.lit(TRAIN_BYTES)))
    rows = sample.where("lang is not null").select("lang", F.explode(F.array_distinct(spread)).alias("part")).orderBy(
        "lang", "part").collect()
    windows = [r.part.encode("utf-8", "replace")[:TRAIN_BYTES].ljust(TRAIN_BYTES) for r in rows]
    return train(windows, [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, predicted from the text alone."""
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = texts.notna().to_numpy()
        shares = pooled(model, texts[known].tolist())
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        names[known], scores[known] = np.array(model.languages, object)[shares.argmax(axis=1)], shares.max(axis=1)
        return pd.DataFrame({"lang_pred": names, "score": np.minimum(scores, 1.0)})

    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.withColumn("_found", predict(readable)).withColumns(
        {"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def with_known_language(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents whose language the network can tell; all of them when nothing could be learned."""
    model = learned(docs)
    if model is None:
        return docs
    found = identify(docs.select(F.struct("*").alias("_row"), "text"), model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("_row.*")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, base, "documents")
    found = identify(docs.select("doc_id", "text"), learned(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
