"""Language identification by a bidirectional gated recurrent network over bytes.

The network labels every byte of a text from what stands before and after it; a document's probabilities are
the mean over its bytes. It is trained in numpy by backpropagation through time on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import text_bytes, text_slices

STATE = 8  # numbers that each direction remembers
TRAIN_BYTES = 64  # length of a training window
WINDOW = 128  # bytes that the network reads in one go; longer texts are read window by window
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages and weights: input by direction and byte, recurrence by direction, output."""

    languages: list[str]
    bytes_in: np.ndarray  # 2 * 256 rows of gate inputs
    recurrent: np.ndarray  # 2 matrices
    out: np.ndarray
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _both_ways(windows: np.ndarray) -> np.ndarray:
    """Rows of `bytes_in` by step, direction and window; the second direction reads from the end."""
    return np.stack([windows.T, windows[:, ::-1].T.astype(np.int32) + 256], 1).astype(np.int32)


def _states(model: LanguageModel, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
    """The state of each direction at each byte: (byte, window, both states)."""
    length, _, n = steps.shape
    state = np.zeros((2, n, STATE), np.float32)
    out = np.empty((length, n, 2 * STATE), np.float32)
    for t in range(length):
        seen = model.bytes_in[steps[t]]
        past = state @ model.recurrent
        gates = _sigmoid(seen[..., :2 * STATE] + past[..., :2 * STATE])
        hold, reset = gates[..., :STATE], gates[..., STATE:]
        new = np.tanh(seen[..., 2 * STATE:] + reset * past[..., 2 * STATE:])
        if keep is not None:
            keep.append((state, hold, reset, new, past[..., 2 * STATE:]))
        state = new + hold * (state - new)
        out[t, :, :STATE] = state[0]
        out[length - 1 - t, :, STATE:] = state[1]
    return out


def byte_probabilities(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """Probability of each language at each byte: (byte, window, language)."""
    scores = _states(model, _both_ways(windows)) @ model.out + model.bias
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def _gradients(model: LanguageModel, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
    steps, kept = _both_ways(windows), []
    states = _states(model, steps, kept)
    length, n, _ = states.shape
    scores = states @ model.out + model.bias
    error = np.exp(scores - scores.max(-1, keepdims=True))
    error /= error.sum(-1, keepdims=True)
    error[:, np.arange(n), labels] -= 1
    error /= length * n
    d_states = error @ model.out.T
    d_recurrent, carried = np.zeros_like(model.recurrent), np.zeros((2, n, STATE), np.float32)
    d_seen = np.empty((length, 2, n, 3 * STATE), np.float32)
    for t in range(length - 1, -1, -1):
        state, hold, reset, new, past = kept[t]
        d = carried + np.stack([d_states[t, :, :STATE], d_states[length - 1 - t, :, STATE:]])
        d_new = d * (1 - hold) * (1 - new * new)
        d_hold = d * (state - new) * hold * (1 - hold)
        d_reset = d_new * past * reset * (1 - reset)
        d_seen[t] = np.concatenate([d_hold, d_reset, d_new], -1)
        d_past = np.concatenate([d_hold, d_reset, d_new * reset], -1)
        d_recurrent += state.transpose(0, 2, 1) @ d_past
        carried = d * hold + d_past @ model.recurrent.transpose(0, 2, 1)
    rows = steps.reshape(-1)
    order = np.argsort(rows, kind="stable")
    used, first = np.unique(rows[order], return_index=True)
    d_bytes = np.zeros_like(model.bytes_in)
    d_bytes[used] = np.add.reduceat(d_seen.reshape(-1, 3 * STATE)[order], first)
    flat = error.reshape(-1, error.shape[-1])
    return [d_bytes, d_recurrent, states.reshape(-1, 2 * STATE).T @ flat, flat.sum(0)]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 300, batch: int = 256,
          rate: float = 0.02, seed: int = 0) -> LanguageModel:
    """Fit the network to byte windows with their language numbers; each language is drawn equally often."""
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 0.3, s).astype(np.float32)
               for s in ((512, 3 * STATE), (2, STATE, 3 * STATE), (2 * STATE, len(languages)), (len(languages),))]
    moves, sizes = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    by_label = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        chosen = np.array([random.choice(by_label[k]) for k in random.integers(0, len(languages), batch)])
        for w, g, m, s in zip(weights, _gradients(LanguageModel(languages, *weights), windows[chosen], labels[chosen]),
                              moves, sizes, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return LanguageModel(languages, *weights)


def fit_language(documents: DataFrame, per_language: int = 400, windows: int = 8) -> LanguageModel | None:
    """Learn from rows (doc_id, text, lang) with a language: `windows` parts, spread over the whole text, of
    `per_language` documents of each language, in the order of a hash of their id. None without such rows."""
    known = documents.where("lang is not null and text is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # hashes are even, so the first `per_language` of a frequent language lie in a small range and the rest needn't meet;
    # languages are few enough to count here, as the model holds each of them
    counts = [F.lit(part) for row in known.groupBy("lang").count().collect() for part in row]
    if not counts:
        return None
    share = F.xxhash64("doc_id") / float(1 << 64) + 0.5
    likely = known.where(share * F.create_map(*counts)[F.col("lang")] < 4 * per_language)
    chosen = likely.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(pc.utf8_lower(part.column("text")))
                found = []
                for lang, start, end in zip(part.column("lang").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    room = max(0, end - start - TRAIN_BYTES)
                    for at in sorted({start + room * k // max(1, windows - 1) for k in range(windows)}):
                        found.append((lang, data[at:min(end, at + TRAIN_BYTES)].tobytes().ljust(TRAIN_BYTES)))
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.binary()))],
                                                 ["lang", "part"])

    chosen = chosen.select("doc_id", "lang").dropDuplicates(["doc_id"])
    rows = known.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text").mapInArrow(
        cut, "lang string, part binary").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "part"])
    labels, languages = pd.factorize(rows["lang"])
    return train(np.frombuffer(b"".join(rows["part"]), np.uint8).reshape(-1, TRAIN_BYTES), labels, list(languages))


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add `lang_pred` and `score`, the mean probability of that language over the text's bytes.

    Whole texts are read. A text that is null or has no letter is UNKNOWN with score 0, as is any text without a model.
    Columns of these names are replaced, all others kept.
    """
    columns = [c for c in documents.columns if c not in ("lang_pred", "score")]
    schema = documents.select(*columns).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a few thousand weights

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = pc.utf8_lower(part.column("text"))
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
                names, scores = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
                if model is not None and lettered.any():
                    pooled = _pooled(model, texts)
                    best = pooled.argmax(1)
                    names[lettered] = np.array(model.languages, object)[best[lettered]]
                    scores[lettered] = pooled.max(1)[lettered]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(np.minimum(scores, 1.0))],
                                                 [*columns, "lang_pred", "score"])

    return documents.select(*columns).mapInArrow(label, schema)


def _pooled(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Mean probability of each language over the bytes of each text."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    row = np.repeat(np.arange(len(lengths)), counts)
    start = offsets[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))
    sums = np.zeros((len(lengths), len(model.languages)))
    padded = np.concatenate([data, np.full(WINDOW, 32, np.uint8)])
    for k in range(0, len(row), 1024):
        own, at = row[k:k + 1024], start[k:k + 1024]
        inside = np.arange(WINDOW) < (offsets[own + 1] - at)[:, None]
        windows = np.where(inside, padded[at[:, None] + np.arange(WINDOW)], 32)
        np.add.at(sums, own, np.einsum("tnl,nt->nl", byte_probabilities(model, windows), inside.astype(np.float32)))
    return sums / np.maximum(lengths, 1)[:, None]
