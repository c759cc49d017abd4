"""Feed-forward networks trained by gradient sums over a whole table.

MLlib's perceptron has sigmoid hidden units, no dropout and a fixed loss. Here
every step sends the weights to all partitions, adds up the gradients of all
rows and updates the weights once. Dropout is drawn from a hash of the row's
key, so the result does not depend on how the table is partitioned. Several
losses can be trained side by side in the same passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from eventide.session import ship_package


@dataclass
class Network:
    """Rectified hidden layers and one output; ``weights`` alternates matrices and biases."""
    output: str  # "linear" or "sigmoid"
    weights: list[np.ndarray]

    @staticmethod
    def init(sizes: list[int], output: str, seed: int, out_bias: float) -> Network:
        rng = np.random.default_rng(seed)
        weights = []
        for a, b in zip(sizes[:-1], sizes[1:]):
            weights += [rng.normal(0.0, np.sqrt(2.0 / a), size=(a, b)), np.zeros(b)]
        weights[-1][:] = out_bias
        return Network(output, weights)

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def with_flat(self, values: np.ndarray) -> Network:
        ends = np.cumsum([w.size for w in self.weights])[:-1]
        return Network(self.output, [v.reshape(w.shape) for v, w in zip(np.split(values, ends), self.weights)])

    def layers(self, x: np.ndarray, masks: list[np.ndarray] | None = None) -> list[np.ndarray]:
        """The input and what each layer makes of it."""
        out, last = [x], len(self.weights) // 2 - 1
        for k in range(last + 1):
            z = out[-1] @ self.weights[2 * k] + self.weights[2 * k + 1]
            if k < last:
                z = np.maximum(z, 0.0) * (masks[k] if masks else 1.0)
            elif self.output == "sigmoid":
                z = 1.0 / (1.0 + np.exp(-z))
            out.append(z)
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.layers(x)[-1][:, 0]


def row_losses(loss: str, y: np.ndarray, out: np.ndarray, scale: float = 1000.0) -> tuple[np.ndarray, np.ndarray]:
    """Loss per row, and its slope in the output (for cross entropy: in the sigmoid's input)."""
    if loss == "cross_entropy":
        p = np.clip(out, 1e-12, 1 - 1e-12)
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)), out - y
    if loss == "mse":
        return (out - y) ** 2, 2 * (out - y)
    if loss == "mae":
        return np.abs(out - y), np.sign(out - y)
    if loss in ("mlae", "mslae"):
        scaled = np.maximum(scale * out, 0.0)
        gap = np.log1p(scaled) - np.log1p(np.maximum(scale * y, 0.0))
        slope = np.where(out > 0, scale / (1.0 + scaled), 0.0)
        return (np.abs(gap), np.sign(gap) * slope) if loss == "mlae" else (gap * gap, 2 * gap * slope)
    raise ValueError(f"unknown loss {loss}")


def dropout_masks(net: Network, key: np.ndarray, step: int, share: float) -> list[np.ndarray]:
    """Per hidden layer, 0 for dropped units and a scale for the others, from each row's key."""
    masks = []
    for layer, bias in enumerate(net.weights[1:-2:2]):
        unit = np.arange(len(bias), dtype=np.uint64) + np.uint64(1_000_003 * (64 * step + layer + 1))
        x = key[:, None] * np.uint64(0x9E3779B97F4A7C15) + unit * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        masks.append(((x >> np.uint64(11)) / 2.0**53 >= share) / (1.0 - share))
    return masks


def gradient_sum(net: Network, x: np.ndarray, y: np.ndarray, loss: str, masks: list[np.ndarray] | None) -> tuple[float, np.ndarray]:
    """Sums over all rows of the loss and of its gradient in the weights."""
    out = net.layers(x, masks)
    losses, slope = row_losses(loss, y, out[-1][:, 0])
    slope, grads = slope[:, None], []
    for k in reversed(range(len(net.weights) // 2)):
        grads = [out[k].T @ slope, slope.sum(axis=0), *grads]
        if k:
            slope = (slope @ net.weights[2 * k].T) * (out[k] > 0) * (masks[k - 1] if masks else 1.0)
    return float(losses.sum()), np.concatenate([g.ravel() for g in grads])


def train(df: DataFrame, key: str, features: str, label: str, hidden: tuple[int, ...], losses: tuple[str, ...],
          output: str = "linear", steps: int = 150, lr: float = 0.01, dropout: float = 0.0, decay: float = 0.0,
          seed: int = 42, held_out: str | None = None, partitions: int | None = None
          ) -> tuple[dict[str, Network], list[tuple[str, int, float, float | None]]]:
    """One network per loss, and (loss, step, training loss, held-out loss) before each update.

    ``features`` is an array column, ``key`` identifies a row and ``held_out``
    names a boolean column of rows that are only measured. Rows lie in one
    partition per core by default; the driver receives one gradient from each.
    ``decay`` pulls the weights towards zero."""
    spark = df.sparkSession
    ship_package(spark)
    apart = F.col(held_out) if held_out else F.lit(False)
    data = df.select(F.xxhash64(key).alias("key"), F.col(features).alias("x"), F.col(label).cast("double").alias("y"),
                     apart.alias("apart")).repartition(partitions or spark.sparkContext.defaultParallelism, "key").cache()
    n, n_apart, mean, width = data.agg(F.count_if(~F.col("apart")), F.count_if("apart"),
                                       F.avg(F.when(~F.col("apart"), F.col("y"))), F.max(F.size("x"))).first()
    if not n:
        raise ValueError("no rows to train on")
    start = mean if output == "linear" else float(np.log((mean + 1e-6) / (1 - mean + 1e-6)))
    nets = {loss: Network.init([width, *hidden, 1], output, seed, start) for loss in losses}
    moments = {loss: (0.0, 0.0) for loss in losses}
    history = []
    for step in range(1, steps + 1):
        sent = spark.sparkContext.broadcast(nets)

        def sums(batches: Iterator[pd.DataFrame], sent=sent, step=step) -> Iterator[pd.DataFrame]:
            total = {loss: np.zeros(2 + len(net.flat())) for loss, net in sent.value.items()}
            for rows in batches:
                if rows.empty:
                    continue
                x, y, apart = np.stack(rows["x"].to_numpy()), rows["y"].to_numpy(), rows["apart"].to_numpy(bool)
                for loss, net in sent.value.items():
                    masks = dropout_masks(net, rows["key"].to_numpy().view(np.uint64)[~apart], step, dropout) if dropout else None
                    value, gradient = gradient_sum(net, x[~apart], y[~apart], loss, masks)
                    beside = row_losses(loss, y[apart], net.predict(x[apart]))[0].sum()
                    total[loss] += np.concatenate(([value, beside], gradient))
            yield pd.DataFrame({"loss": list(total), "total": list(total.values())})

        found = data.mapInPandas(sums, "loss string, total array<double>").collect()
        sent.unpersist()
        for loss, net in nets.items():
            value, beside, *gradient = np.sum([r["total"] for r in found if r["loss"] == loss], axis=0)
            history.append((loss, step, float(value / n), float(beside / n_apart) if n_apart else None))
            weights = net.flat()
            slope = np.array(gradient) / n + decay * weights
            first, second = moments[loss]  # Adam: running means of the gradient and of its square
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            moments[loss] = first, second
            move = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            nets[loss] = net.with_flat(weights - lr * move)
    data.unpersist()
    return nets, history


def predict(net: Network, df: DataFrame, features: str, out: str = "prediction") -> DataFrame:
    """Score rows with the network inside Arrow batches (no shuffle)."""
    ship_package(df.sparkSession)
    sent = df.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = np.stack(rows[features].to_numpy()) if len(rows) else None
            yield rows.assign(**{out: sent.value.predict(x) if len(rows) else np.empty(0)})

    return df.mapInPandas(score, T.StructType([*df.schema.fields, T.StructField(out, T.DoubleType())]))
