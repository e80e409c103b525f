"""Toxic passages: maximal scoring segments over token log-odds.

A model holds the log-odds of each token between toxic and clean documents, shrunk by a Dirichlet
prior. In a text, each run of tokens that no neighbour can improve is a segment; its E-value says how
many segments of that score a clean text of that length has by chance (extreme-value statistics).
The strongest evidence of a text, calibrated on the labelled documents, is its score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import stored
from .words import grams, mixed, text_slices, words_of

SLOTS = 1 << 20  # tokens share this many log-odds, so a model has a fixed size
STEMS = (6, 5)  # a word that is too rare to judge is judged by its first bytes
UNKNOWN = -0.1
SKETCHES = 4
SIGNIFICANT = 0.01  # largest E-value of a passage
PASSAGES = "array<struct<first_word:int,n_words:int,score:double,e_value:double>>"


class ToxicityModel(NamedTuple):
    """Log-odds by token slot, the decay and size constants of chance segments, and the calibration."""

    scores: np.ndarray
    decay: float
    size: float
    slope: float
    offset: float


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a score sequence, in linear time."""
    found: list[list] = []  # start, end, sum before, sum after, nearest earlier entry with a lower sum before
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    up = scores > 0
    starts = np.flatnonzero(up & ~np.concatenate([[False], up[:-1]]))
    ends = np.flatnonzero(up & ~np.concatenate([up[1:], [False]])) + 1
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        before, after = sums[start], sums[end]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                found.append([start, end, before, after, k])
                break
            start, before = found[k][0], found[k][2]
            del found[k:]
    return [(s, e, float(b - a)) for s, e, a, b, _ in found]


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text's row of each word, and the word's slots: of the whole word, then of its stems."""
    words = words_of(texts, STEMS)
    codes = np.stack([words.code, *words.prefixes])
    return words.row, ((codes + np.arange(len(codes), dtype=np.uint64)[:, None]) % np.uint64(SLOTS)).astype(np.int32)


def _token_scores(scores: np.ndarray, row: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The first of a word's slots that the model knows decides; an unknown word counts slightly against.

    So does a word right after itself: repeating a word adds no evidence.
    """
    out = np.full(slots.shape[1], np.nan, np.float32)
    for level in slots:
        out = np.where(np.isnan(out), scores[level], out)
    out[1:][(slots[0][1:] == slots[0][:-1]) & (row[1:] == row[:-1])] = np.nan
    return np.nan_to_num(out, nan=UNKNOWN)


def _evidence(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple[float, list[dict]]]:
    """For each text: minus the log of the E-values of its significant segments together, and all segments."""
    row, slots = _slots(texts)
    scores = _token_scores(model.scores, row, slots)
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        chance = np.log(model.size * max(last - first, 1))
        best, found = -chance, []
        if (scores[first:last] > 0).any():
            found = [{"first_word": start, "n_words": end - start, "score": score,
                      "e_value": float(np.exp(chance - model.decay * score))}
                     for start, end, score in segments(scores[first:last])]
            ranked = model.decay * np.sort([p["score"] for p in found])[::-1] - chance
            best = ranked[0] + ranked[1:][ranked[1:] > -np.log(SIGNIFICANT)].sum()
        yield float(best), found


def fit_toxicity(labelled: DataFrame, prior: float = 20.0, least_documents: int = 4) -> ToxicityModel:
    """Learn from rows of (text, toxic 0 or 1); rows with a null label are left out.

    Counts are documents holding a token, summed over all rows; copies of a text count once. What reaches the driver is a count for
    each of SLOTS slots at most. With one class only, or no rows, every text scores that class's share.
    """
    labelled = stored(labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
                      .mapInArrow(_sketched, "text string, toxic int, sketch long").dropDuplicates(["sketch", "toxic"])
                      .drop("sketch"), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, SLOTS), np.int64)
        rows = np.zeros(2, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                toxic = part.column("toxic").to_numpy(zero_copy_only=False)
                rows += np.bincount(toxic > 0, minlength=2)
                row, slots = _slots(part.column("text"))
                for pair in np.unique(slots.astype(np.int64) + row * SLOTS).reshape(1, -1):
                    for label in (0, 1):
                        own = pair[(toxic[pair // SLOTS] > 0) == label]
                        sums[label] += np.bincount(own % SLOTS, minlength=SLOTS)
        used = np.flatnonzero(sums.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *used.tolist()], pa.int32()), pa.array(np.concatenate([rows[:1], sums[0][used]])),
             pa.array(np.concatenate([rows[1:], sums[1][used]]))], ["slot", "clean", "toxic"])

    counts = labelled.mapInArrow(count, "slot int, clean long, toxic long").groupBy("slot").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(
        F.expr(f"slot < 0 or clean + toxic >= {least_documents}")).toPandas()
    totals = counts[counts.slot < 0]
    clean_rows, toxic_rows = int(totals.clean.sum()), int(totals.toxic.sum())
    scores = np.full(SLOTS, np.nan, np.float32)
    if not clean_rows or not toxic_rows:
        share = 1.0 if toxic_rows else 0.0
        return ToxicityModel(scores, 1.0, 1.0, 0.0, 20.0 * share - 10.0)
    counts = counts[counts.slot >= 0]
    clean, toxic = counts.clean.to_numpy(float), counts.toxic.to_numpy(float)
    share = (clean + toxic) / (clean_rows + toxic_rows)
    weights = [(toxic + prior * share) / (toxic_rows + prior), (clean + prior * share) / (clean_rows + prior)]
    odds = np.log(weights[0] / weights[1])
    spread = np.sqrt(1 / (toxic + prior * share) + 1 / (clean + prior * share))
    scores[counts.slot.to_numpy()] = np.where(odds > 2.5 * np.minimum(spread, 1), odds, np.minimum(odds, 0) + UNKNOWN)

    # the decay of chance scores solves E[exp(decay * score)] = 1 over the tokens of clean documents
    value, weight = scores[counts.slot.to_numpy()], clean / clean.sum()
    low, high = 1e-3, 20.0
    for _ in range(60):
        decay = (low + high) / 2
        low, high = (decay, high) if (weight * np.exp(np.minimum(decay * value, 500))).sum() < 1 else (low, decay)
    model = ToxicityModel(scores, low, 1.0, 1.0, 0.0)
    evidence, label, n = _histogram(labelled, model)
    order = np.argsort(evidence[label == 0])
    half = np.searchsorted(np.cumsum(n[label == 0][order]), n[label == 0].sum() / 2)
    # half of the clean documents have no evidence above this
    model = model._replace(size=float(np.log(2) * np.exp(evidence[label == 0][order][half])))
    slope, offset = _logistic(*_histogram(labelled, model))
    return model._replace(slope=slope, offset=offset)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a code of the smallest of four words in a row by SKETCHES orders, which copies share and texts with a common passage don't."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = words_of(part.column("text"))
            codes, first = grams(words, 4)
            sketch = np.zeros(part.num_rows, np.uint64)
            np.add.at(sketch, words.row, words.code)
            rows, starts = np.unique(words.row[first], return_index=True)
            sketch[rows] = 0
            for _ in range(SKETCHES if len(rows) else 0):
                sketch[rows] = mixed(sketch[rows] + np.minimum.reduceat(codes, starts))
                codes = mixed(codes + np.uint64(1))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sketch.view(np.int64))], [*part.schema.names, "sketch"])


def _histogram(labelled: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Evidence, label and number of documents, in quarter steps of evidence from -25 to 100."""
    bins = labelled.mapInArrow(_binned(model), "bin int, toxic int, n long").groupBy("bin", "toxic").agg(
        F.sum("n").alias("n")).toPandas()
    return bins["bin"].to_numpy(float) / 4, bins.toxic.to_numpy(float), bins.n.to_numpy(float)


def _binned(model: ToxicityModel):
    """Count the documents of each batch by step of evidence and label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                best = np.array([x for x, _ in _evidence(model, part.column("text"))])
                label = part.column("toxic").to_numpy(zero_copy_only=False) > 0
                pairs, n = np.unique(np.stack([np.clip(np.round(best * 4), -100, 400), label]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0].astype(np.int32)), pa.array(pairs[1].astype(np.int32)),
                                                  pa.array(n)], ["bin", "toxic", "n"])
    return count


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one variable by Newton steps, with a weak pull to zero."""
    w = np.zeros(2)
    design = np.stack([x, np.ones_like(x)], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (n * (y - p)) - 1e-2 * w
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(max(w[0], 0.0)), float(w[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add `score` (0 to 1) and `passages` (every segment with an E-value of at most SIGNIFICANT) to each row.

    Whole texts are read; a null or empty text has no passage and the score of a text without evidence.
    Other columns stay; columns named `score` or `passages` are replaced.
    """
    columns = [c for c in documents.columns if c not in ("score", "passages")]
    schema = documents.select(*columns).withColumns({"score": F.lit(0.0), "passages": F.lit(None).cast(PASSAGES)}).schema
    shared = documents.sparkSession.sparkContext.broadcast(model)  # SLOTS numbers, whatever the corpus

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("score", pa.float64()),
                                   ("e_value", pa.float64())]))
        for batch in batches:
            for part in text_slices(batch, text):
                rows = list(_evidence(model, part.column(text)))
                best = np.clip(model.slope * np.array([x for x, _ in rows]) + model.offset, -30, 30)
                passages = [[p for p in found if p["e_value"] <= SIGNIFICANT] for _, found in rows]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-best))), pa.array(passages, kind)],
                                                 [*columns, "score", "passages"])

    return documents.select(*columns).mapInArrow(score, schema)
