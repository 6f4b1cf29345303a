"""Quality of documents, learned from labels and statistics of the texts.

A ridge regression over random Fourier features stands in for one with a Gaussian
kernel; isotonic regression then turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import blocks, column, utf8, words

#: Kinds of characters whose share of a text counts.
KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{}~",
    "shouts": b"!",
    "bars": b"|",
    "breaks": b"\n",
    "other": bytes(range(0x80, 0x100)),
}
FEATURES = len(KINDS) + 7


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    turns: np.ndarray  # random directions and shifts of the Fourier features
    shifts: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # outputs and the probabilities they stand for, both ascending
    chances: np.ndarray


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` numbers per text; an empty text has zeros."""
    kind = np.zeros(256, np.uint8)
    for i, members in enumerate(KINDS.values()):
        kind[list(members)] = i + 1
    size = np.maximum(np.diff(offsets), 1)
    kinds = kind[data]
    shares = [np.diff(np.concatenate(([0], np.cumsum(kinds == i + 1)))[offsets]) / size for i in range(len(KINDS))]
    found = words(data, offsets)
    first, n = found.first, np.maximum(np.diff(found.first), 1)

    def part(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[first]) / n

    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first)).astype(np.uint64)
    bits = np.uint64(max(1, len(offsets).bit_length()))
    keys = np.sort(text << (np.uint64(64) - bits) | found.hashes >> bits)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    again = np.zeros(len(keys), bool)
    again[1:] = found.hashes[1:] == found.hashes[:-1]
    again[first[:-1][first[:-1] < len(keys)]] = False
    length = found.end - found.start
    last = kinds[found.end - 1] if len(keys) else np.zeros(0, np.uint8)
    marked = (last >= 4) & (last <= 6)
    return np.stack([np.sqrt(s) for s in shares] + [
        np.log1p(np.diff(first)), np.log1p(np.diff(offsets) / n), part(length <= 3), part(length > 12), part(new), part(again), part(marked),
    ], axis=1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """row (struct of all columns of ``docs``) and features (array of numbers) of its texts; null counts as empty."""
    inputs = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            values = statistics(*utf8(column(block, "text")))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * FEATURES, pa.int32()), pa.array(values.ravel(), pa.float64()))
            yield pa.RecordBatch.from_arrays([block.column("row"), lists], ["row", "features"])

    return inputs.mapInArrow(measure, inputs.select("row", F.array(F.lit(0.0)).alias("features")).schema)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, FEATURES)


def _fourier(features: np.ndarray, m: QualityModel) -> np.ndarray:
    scaled = np.clip((features - m.mean) / m.scale, -6, 6)
    waves = np.cos(scaled @ m.turns + m.shifts) * np.sqrt(2 / len(m.shifts))
    return np.concatenate([waves, np.ones((len(waves), 1))], axis=1)


def fit_quality(labelled: DataFrame, waves: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learn from all rows of ``labelled`` (features, label 0 or 1; others are left out).

    Tasks sum their part of the normal equations, so what is gathered depends on the
    number of ``waves`` alone. Every fourth row is kept from the regression and used to
    calibrate it. Without labelled rows every score is one half.
    """
    rows = labelled.select("features", F.col("label").cast("double").alias("label")).where("label in (0, 1)")
    rows = rows.withColumn("calibrate", F.pmod(F.xxhash64("features"), F.lit(4)) == 0)
    each = [F.col("features")[i] for i in range(FEATURES)]
    moments = rows.agg(*[F.mean(c) for c in each], *[F.stddev_pop(c) for c in each]).first()
    mean, scale = np.array([x or 0.0 for x in moments], float).reshape(2, -1)
    random = np.random.default_rng(seed)
    model = QualityModel(mean, np.maximum(scale, 1e-3), random.normal(size=(FEATURES, waves)) / width, random.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1), np.array([0.0]), np.array([0.5]))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            x = _fourier(_matrix(batch.column("features")), shared.value)
            total += x.T @ np.concatenate([x, batch.column("label").to_numpy()[:, None]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(range(waves + 1), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], ["line", "sums"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x) for x in group["sums"].to_pylist())
        return pa.table({"line": group["line"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    shape = "line int, sums binary"
    lines = rows.where(~F.col("calibrate")).mapInArrow(equations, shape).groupBy("line").applyInArrow(add, shape).toArrow().sort_by("line")
    if lines.num_rows:
        sums = np.stack([np.frombuffer(x) for x in lines["sums"].to_pylist()])
        amount = max(1.0, sums[-1, -2])
        model.weights = np.linalg.solve(sums[:, :-1] + ridge * amount * np.eye(waves + 1) / waves, sums[:, -1])
    outputs = _outputs(rows.where("calibrate"), model).groupBy(F.round("output", 3).alias("output"))
    bins = outputs.agg(F.sum("row.label").alias("good"), F.count("*").alias("n")).toPandas().sort_values("output")
    if len(bins):
        model.steps, model.chances = bins.output.to_numpy(float), isotonic(bins.good.to_numpy(float), bins.n.to_numpy(float))
    return model


def isotonic(good: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The rising step function nearest to the shares ``good / n``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for g, m in zip(good, n, strict=True):
        pools.append([g, m, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g, m, k = pools.pop()
            pools[-1] = [pools[-1][0] + g, pools[-1][1] + m, pools[-1][2] + k]
    return np.concatenate([np.full(int(k), g / m) for g, m, k in pools])


def _outputs(rows: DataFrame, model: QualityModel) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)
    inputs = rows.select(F.struct(*[rows[c] for c in rows.columns if c != "features"]).alias("row"), "features")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output = _fourier(_matrix(batch.column("features")), shared.value) @ shared.value.weights
            chance = np.interp(output, shared.value.steps, shared.value.chances)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(output), pa.array(chance)], ["row", "output", "score"])

    return inputs.mapInArrow(predict, inputs.select("row", F.lit(0.0).alias("output"), F.lit(0.0).alias("score")).schema)


def quality_scores(measured: DataFrame, model: QualityModel) -> DataFrame:
    """row (as in ``document_statistics``) and score: the chance, 0 to 1, that a text is good."""
    return _outputs(measured, model).select(F.col("row.row").alias("row"), "score")
