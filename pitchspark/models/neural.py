"""Small dense networks trained data-parallel over Spark partitions.

The weights are model-sized (a few thousand numbers) and live on the driver.
Every partition runs the forward and backward passes over its rows with
NumPy (``mapInPandas`` with Arrow batches).
Each step is one Spark job: every partition sums the gradient of its own rows
(all of them, or those of a mini-batch), and the driver takes the step. Rows
with role ``valid`` only add to the validation loss, which can end the training.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Training rows that are worth a task of their own.
TASK_ROWS = 20_000
RELU, SOFTMAX, SOFTPLUS, SIGMOID, LINEAR = "relu", "softmax", "softplus", "sigmoid", "linear"


@dataclass
class Network:
    """Shared layers, then one or more heads; ``weights`` is a flat list of (W, b) pairs."""
    body: list[tuple[int, int, str]]
    heads: list[list[tuple[int, int, str]]]
    weights: list[np.ndarray] = field(default_factory=list)

    def init(self, seed: int) -> "Network":
        """He-normal hidden layers; output layers start near zero, so the first
        predictions are uninformative (uniform classes, rates near softplus(0))."""
        rng = np.random.default_rng(seed)
        self.weights = []
        last = {len(self.body) + sum(len(h) for h in self.heads[:i + 1]) - 1 for i in range(len(self.heads))}
        for k, (n_in, n_out, _) in enumerate(self.layers()):
            scale = 0.01 if k in last else np.sqrt(2.0 / n_in)
            self.weights.append(rng.normal(0.0, scale, (n_in, n_out)))
            self.weights.append(np.zeros(n_out))
        return self

    def layers(self):
        return self.body + [layer for head in self.heads for layer in head]

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        np.savez(buf, *self.weights)
        return buf.getvalue()

    def load_bytes(self, blob: bytes) -> "Network":
        data = np.load(io.BytesIO(blob))
        self.weights = [data[f"arr_{i}"] for i in range(len(data.files))]
        return self


def _act(z, kind):
    if kind == RELU:
        return np.maximum(z, 0.0)
    if kind == SOFTPLUS:
        return np.logaddexp(0.0, z)
    if kind == SIGMOID:
        return 1.0 / (1.0 + np.exp(-z))
    if kind == SOFTMAX:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)
    return z


def forward(net: Network, x: np.ndarray):
    """Outputs of each head, and the cache needed for the backward pass."""
    w = net.weights
    acts = [x]
    pre = []
    i = 0
    h = x
    for _, _, kind in net.body:
        z = h @ w[i] + w[i + 1]
        pre.append(z)
        h = _act(z, kind)
        acts.append(h)
        i += 2
    outs, head_cache = [], []
    for head in net.heads:
        hh = h
        hp, ha = [], [hh]
        for _, _, kind in head:
            z = hh @ w[i] + w[i + 1]
            hp.append(z)
            hh = _act(z, kind)
            ha.append(hh)
            i += 2
        outs.append(hh)
        head_cache.append((hp, ha))
    return outs, (acts, pre, head_cache)


def _dact(z, a, kind):
    if kind == RELU:
        return (z > 0).astype(float)
    if kind == SOFTPLUS:
        return 1.0 / (1.0 + np.exp(-z))
    if kind == SIGMOID:
        return a * (1 - a)
    return np.ones_like(z)


def backward(net: Network, cache, out_grads: list[np.ndarray], input_grad: bool = False):
    """Gradients of the weights (and optionally of the input) given d loss / d pre-activation of each head's
    last layer (softmax and cross-entropy, or softplus and Poisson loss, are folded in by the caller)."""
    acts, pre, head_cache = cache
    w = net.weights
    grads = [None] * len(w)
    nb = len(net.body)
    i_head = 2 * nb
    dh_body = np.zeros_like(acts[-1])
    for head, (hp, ha), g in zip(net.heads, head_cache, out_grads):
        idx = [i_head + 2 * k for k in range(len(head))]
        dz = g
        for k in range(len(head) - 1, -1, -1):
            wi = idx[k]
            grads[wi] = ha[k].T @ dz
            grads[wi + 1] = dz.sum(axis=0)
            da = dz @ w[wi].T
            if k > 0:
                dz = da * _dact(hp[k - 1], ha[k], head[k - 1][2])
            else:
                dh_body = dh_body + da
        i_head += 2 * len(head)
    da = dh_body
    for k in range(nb - 1, -1, -1):
        dz = da * _dact(pre[k], acts[k + 1], net.body[k][2])
        grads[2 * k] = acts[k].T @ dz
        grads[2 * k + 1] = dz.sum(axis=0)
        da = dz @ w[2 * k].T
    return grads, (da if input_grad else None)


def softmax_ce(net: Network, x: np.ndarray, y: np.ndarray):
    """Summed cross-entropy, correct count and weight gradients for integer labels ``y``."""
    (p,), cache = forward(net, x)
    n = len(x)
    eps = 1e-12
    loss = -np.log(p[np.arange(n), y] + eps).sum()
    g = p.copy()
    g[np.arange(n), y] -= 1.0
    grads, _ = backward(net, cache, [g])
    return loss, int((p.argmax(axis=1) == y).sum()), grads


def poisson_heads(net: Network, x: np.ndarray, y: np.ndarray):
    """Summed Poisson loss rate - y ln(rate) over softplus heads (one target column per head)."""
    outs, cache = forward(net, x)
    loss = 0.0
    gs = []
    acts, pre, head_cache = cache
    for h, (rate, (hp, _)) in enumerate(zip(outs, head_cache)):
        r = np.maximum(rate[:, 0], 1e-8)
        t = y[:, h]
        loss += (r - t * np.log(r)).sum()
        dr = 1.0 - t / r
        gs.append((dr * (1.0 / (1.0 + np.exp(-hp[-1][:, 0]))))[:, None])
    grads, _ = backward(net, cache, gs)
    return loss, 0, grads


def _labels(objective, y):
    return y[:, 0].astype(int) if objective is softmax_ce else y


def _flat(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def _shaped(flat: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    parts = np.split(flat, np.cumsum([a.size for a in like])[:-1])
    return [part.reshape(a.shape) for part, a in zip(parts, like)]


def _sums(net: Network, rows: DataFrame, objective, weights: np.ndarray, batch: tuple[int, int, int] | None = None,
          measure: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Totals over all rows at ``weights``: loss, hits and number of training rows, loss and number of validation rows; the gradient.

    With ``batch`` (epoch, number of batches, which one) only the training rows of
    that batch add to the gradient, and their number is a sixth total. Without
    ``measure`` no other rows are looked at.
    """
    def run(batches):
        local = Network(net.body, net.heads, _shaped(weights, net.weights))
        totals, gradient = np.zeros(6), np.zeros(len(weights))
        for pdf in batches:
            if not len(pdf):
                continue
            x, y = np.stack(pdf["x"].to_numpy()), np.stack(pdf["y"].to_numpy())
            train = (pdf["role"] == "train").to_numpy()
            inside = train if batch is None else train & in_batch(pdf["shuffle"].to_numpy(), *batch)
            if inside.any():
                loss, hits, grads = objective(local, x[inside], _labels(objective, y[inside]))
                totals[:3] += loss, hits, inside.sum()
                totals[5] += inside.sum()
                gradient += _flat(grads)
            if measure and (rest := train & ~inside).any():
                totals[:3] += *objective(local, x[rest], _labels(objective, y[rest]))[:2], rest.sum()
            if measure and not train.all():
                totals[3:5] += objective(local, x[~train], _labels(objective, y[~train]))[0], (~train).sum()
        yield pd.DataFrame({"totals": [totals.tolist()], "gradient": [gradient.tolist()]})

    parts = rows.mapInPandas(run, "totals array<double>, gradient array<double>").collect()
    return np.sum([p["totals"] for p in parts], axis=0), np.sum([p["gradient"] for p in parts], axis=0)


def in_batch(shuffle: np.ndarray, epoch: int, batches: int, number: int) -> np.ndarray:
    """Which rows are in a batch of an epoch; ``shuffle`` is a random number of each row, mixed anew in every epoch."""
    mixed = (shuffle.astype(np.int64).view(np.uint64) ^ np.uint64(epoch)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(33)) % np.uint64(batches) == number


def train_in_batches(net: Network, rows: DataFrame, objective, epochs: int, batches: int = 2, rate: float = 0.02, weight_decay: float = 1e-3):
    """Adam over seeded mini-batches of ``rows`` (columns x, y, role and shuffle, a random number of each row).

    A batch is a share of all rows, whatever their partitions, and takes one Spark
    job, which sums its gradient where the rows are. The rate falls to zero over
    the epochs. Returns for each epoch its number and the loss and accuracy of all
    training rows and the loss of the validation rows (None without any), measured
    with the weights at its end.
    """
    rows = rows.coalesce(1 + rows.count() // TASK_ROWS).cache()
    weights = _flat(net.weights)
    mean, square, history = np.zeros_like(weights), np.zeros_like(weights), []

    def record(epoch: int, totals: np.ndarray) -> None:
        n = max(totals[2], 1)
        history.append((epoch, float(totals[0] / n), float(totals[1] / n), float(totals[3] / totals[4]) if totals[4] else None))

    for epoch in range(1, epochs + 1):
        for number in range(batches):
            # The first batch of an epoch also measures the one before it.
            totals, gradient = _sums(net, rows, objective, weights, (epoch, batches, number), measure=number == 0 and epoch > 1)
            if number == 0 and epoch > 1:
                record(epoch - 1, totals)
            if not totals[5]:
                continue
            gradient = gradient / totals[5] + weight_decay * weights
            step = (epoch - 1) * batches + number + 1
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            moved = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            weights = weights - rate * (1 - (step - 1) / (epochs * batches)) * moved
    record(epochs, _sums(net, rows, objective, weights)[0])
    rows.unpersist()
    net.weights = _shaped(weights, net.weights)
    return history


def _direction(gradient: np.ndarray, steps: list[np.ndarray], changes: list[np.ndarray]) -> np.ndarray:
    """The L-BFGS search direction from the last steps and the changes of the gradient over them."""
    q, shares = gradient.copy(), []
    for s, y in zip(reversed(steps), reversed(changes)):
        shares.append(s @ q / (s @ y))
        q -= shares[-1] * y
    if steps:
        q *= steps[-1] @ changes[-1] / (changes[-1] @ changes[-1])
    for s, y, share in zip(steps, changes, reversed(shares)):
        q += (share - y @ q / (s @ y)) * s
    return -q


def train(net: Network, rows: DataFrame, objective, epochs: int, patience: int | None = None, weight_decay: float = 1e-3, memory: int = 10):
    """L-BFGS over ``rows`` (columns x: array<double>, y: array<double>, role), one Spark job per epoch.

    Every partition sums the loss and gradient of its own rows, and the driver
    adds them up, so the way rows are partitioned changes nothing but rounding.
    A step that raises the loss is halved, which takes another epoch. Returns
    the history (epoch, loss, accuracy, validation loss). With ``patience``,
    training stops after that many epochs without a lower validation loss, and
    the best weights are restored.
    """
    weights, history = _flat(net.weights), []
    steps: list[np.ndarray] = []
    changes: list[np.ndarray] = []
    at, at_loss, at_gradient, move = weights, None, None, None
    best, best_weights, since = float("inf"), weights, 0
    for epoch in range(1, epochs + 1):
        totals, gradient = _sums(net, rows, objective, weights)
        n = max(totals[2], 1)
        loss = totals[0] / n + weight_decay / 2 * weights @ weights
        gradient = gradient / n + weight_decay * weights
        valid = totals[3] / totals[4] if totals[4] else None
        history.append((epoch, float(totals[0] / n), float(totals[1] / n), None if valid is None else float(valid)))
        if at_loss is not None and not loss <= at_loss + 1e-4 * (at_gradient @ move):
            move = move / 2
            if np.abs(move).max() < 1e-9:
                break
            weights = at + move
            continue
        if patience is not None and valid is not None:
            since = 0 if valid < best - 1e-12 else since + 1
            if not since:
                best, best_weights = valid, weights
            elif since >= patience:
                break
        if at_loss is not None and move @ (gradient - at_gradient) > 1e-12:
            steps, changes = [*steps, move][-memory:], [*changes, gradient - at_gradient][-memory:]
        at, at_loss, at_gradient = weights, loss, gradient
        if np.abs(gradient).max() < 1e-6:
            break
        move = _direction(gradient, steps, changes)
        if not steps:
            move = move / max(1.0, np.linalg.norm(move))
        weights = at + move
    net.weights = _shaped(best_weights if best < float("inf") else at, net.weights)
    return history


def score(net: Network, rows: DataFrame, keys: list[str], names: list[list[str]]) -> DataFrame:
    """Forward pass over ``rows`` (column x) in one ``mapInPandas``; ``names`` labels each head's outputs."""
    blob = net.to_bytes()
    flat = [n for head in names for n in head]
    schema = ", ".join([f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys] + [f"{n} double" for n in flat])

    def run(batches):
        local = Network(net.body, net.heads).load_bytes(blob)
        for pdf in batches:
            if not len(pdf):
                continue
            x = np.stack(pdf["x"].to_numpy())
            outs, _ = forward(local, x)
            out = pdf[keys].copy()
            for head, o in zip(names, outs):
                for j, n in enumerate(head):
                    out[n] = o[:, j]
            yield out
    return rows.select(*keys, "x").mapInPandas(run, schema)


def input_saliency(net: Network, rows: DataFrame) -> DataFrame:
    """Per feature, the mean absolute gradient of the predicted class's logit with respect to the input."""
    blob = net.to_bytes()
    d = net.body[0][0]

    def run(batches):
        local = Network(net.body, net.heads).load_bytes(blob)
        total = np.zeros(d)
        n = 0
        for pdf in batches:
            if not len(pdf):
                continue
            x = np.stack(pdf["x"].to_numpy())
            (p,), cache = forward(local, x)
            g = np.zeros_like(p)
            g[np.arange(len(x)), p.argmax(axis=1)] = 1.0
            _, dx = backward(local, cache, [g], input_grad=True)
            total += np.abs(dx).sum(axis=0)
            n += len(x)
        yield pd.DataFrame({"j": np.arange(d), "s": total, "n": np.full(d, n)})
    out = rows.select("x").mapInPandas(run, "j long, s double, n long")
    return out.groupBy("j").agg((F.sum("s") / F.sum("n")).alias("saliency"))
