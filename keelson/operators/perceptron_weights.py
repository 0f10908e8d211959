"""Weights of a feed-forward classifier, fitted on rows packed into blocks.

The network is MLlib's: sigmoid hidden layers, a softmax on top and the mean cross
entropy as loss.  Every step of the optimiser is one job: tasks work out the loss
and its gradient block by block with matrix products, and only their sums reach
the driver.  Rows and activations are kept in single precision, sums over blocks
and the weights in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a block; their activations fit a processor's cache.
BLOCK_ROWS = 1_000
#: Past steps that the quasi-Newton solver remembers.
MEMORY = 10
#: A solver stops when a step gains less than this share.
TOLERANCE = 1e-6


def packed_rows(rows: DataFrame, features: str, label: str) -> RDD:
    """(labels, features) of up to BLOCK_ROWS rows each, as bytes."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), BLOCK_ROWS):
                some = batch.iloc[i:i + BLOCK_ROWS]
                yield pd.DataFrame({"labels": [some["label"].to_numpy(np.int32).tobytes()],
                                    "features": [np.stack(some["features"]).astype(np.float32).tobytes()]})

    values = rows.select(F.col(label).cast("int").alias("label"), vector_to_array(features, "float32").alias("features"))
    return values.mapInPandas(pack, "labels binary, features binary").rdd.map(lambda r: (bytes(r[0]), bytes(r[1])))


def _layers(weights: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix (inputs, outputs) and offsets of every layer, in MLlib's order of weights."""
    found, at = [], 0
    for n_in, n_out in zip(sizes, sizes[1:]):
        matrix, at = weights[at:at + n_in * n_out].reshape(n_in, n_out), at + n_in * n_out
        found.append((matrix, weights[at:at + n_out]))
        at += n_out
    return found


def loss_and_gradient(weights: np.ndarray, sizes: list[int], x: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Cross entropy summed over some rows, and its gradient."""
    layers = _layers(weights.astype(np.float32), sizes)
    inputs = [x]
    for matrix, offsets in layers[:-1]:
        # The sigmoid of z is half of 1 + tanh(z / 2).
        z = inputs[-1] @ (matrix / 2)
        z += offsets / 2
        np.tanh(z, out=z)
        z += 1
        z /= 2
        inputs.append(z)
    top = (inputs[-1] @ layers[-1][0] + layers[-1][1]).T.astype(float)
    top -= top.max(axis=0)
    total = np.log(np.exp(top).sum(axis=0))
    rows = np.arange(len(x))
    loss = float((total - top[labels, rows]).sum())
    error = np.exp(top - total)
    error[labels, rows] -= 1
    error = error.T.astype(np.float32)
    ones, parts = np.ones(len(x), np.float32), []
    for i in range(len(layers) - 1, -1, -1):
        parts += [ones @ error, (inputs[i].T @ error).ravel()]
        if i:
            error = error @ layers[i][0].T
            error *= inputs[i]
            inputs[i] -= 1
            error *= inputs[i]
            np.negative(error, out=error)
    return loss, np.concatenate(parts[::-1], dtype=float)


def mean_loss(blocks: RDD, sizes: list[int], n: int) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """Mean loss over all rows and its gradient, as a function of the weights."""
    depth = 1 if blocks.getNumPartitions() <= 64 else 2

    def at(weights: np.ndarray) -> tuple[float, np.ndarray]:
        shared = blocks.context.broadcast(weights)

        def add_up(some: Iterator[tuple[bytes, bytes]]) -> Iterator[np.ndarray]:
            total = np.zeros(len(shared.value) + 1)
            for labels, features in some:
                y = np.frombuffer(labels, np.int32)
                loss, gradient = loss_and_gradient(shared.value, sizes, np.frombuffer(features, np.float32).reshape(len(y), -1), y)
                total[0] += loss
                total[1:] += gradient
            yield total

        total = blocks.mapPartitions(add_up).treeReduce(np.add, depth) / n
        shared.unpersist()
        return float(total[0]), total[1:]

    return at


def quasi_newton(loss: Callable, weights: np.ndarray, max_iter: int) -> np.ndarray:
    """Limited-memory BFGS; a step is halved until the loss falls enough."""
    value, gradient = loss(weights)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for turn in range(max_iter):
        direction, shares = -gradient, []
        for s, y in reversed(steps):
            shares.append(s @ direction / (s @ y))
            direction = direction - shares[-1] * y
        if steps:
            s, y = steps[-1]
            direction = direction * (s @ y) / (y @ y)
        for (s, y), share in zip(steps, reversed(shares)):
            direction = direction + (share - y @ direction / (s @ y)) * s
        slope = gradient @ direction
        size = 1.0 if steps else 1 / max(1.0, float(np.linalg.norm(gradient)))
        while True:
            new = weights + size * direction
            new_value, new_gradient = loss(new)
            if new_value <= value + 1e-4 * size * slope or size < 1e-8:
                break
            size /= 2
        if new_value > value:
            break
        s, y = new - weights, new_gradient - gradient
        if s @ y > 1e-10 * (y @ y):
            steps = [*steps, (s, y)][-MEMORY:]
        gain = value - new_value
        weights, value, gradient = new, new_value, new_gradient
        if gain <= TOLERANCE * max(abs(value), 1e-6) or np.linalg.norm(gradient) <= TOLERANCE:
            break
    return weights


def gradient_descent(loss: Callable, weights: np.ndarray, max_iter: int, step: float) -> np.ndarray:
    """Steps of a fixed share of the gradient over all rows."""
    for _ in range(max_iter):
        move = step * loss(weights)[1]
        weights = weights - move
        if np.linalg.norm(move) < TOLERANCE * max(1.0, float(np.linalg.norm(weights))):
            break
    return weights


def fitted_weights(rows: DataFrame, features: str, label: str, sizes: list[int], weights: np.ndarray, n: int,
                   solver: str, max_iter: int, step: float) -> np.ndarray:
    """Weights fitted on all n rows, from the given ones on."""
    blocks = packed_rows(rows, features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loss = mean_loss(blocks, sizes, n)
        return gradient_descent(loss, weights, max_iter, step) if solver == "gd" else quasi_newton(loss, weights, max_iter)
    finally:
        blocks.unpersist()
