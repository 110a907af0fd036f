"""Reference gradient descent that applies updates sequentially in one process, without moments or step maps."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    row_id: int
    x: list[float]
    y: float
    row: dict | None = None


class Visit(NamedTuple):
    step: int
    epoch: int
    block_id: int | None
    n_rows: int
    weights: list[float]
    memory: list[float]


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def dot(left, right) -> float:
    return reduce(add, (a * b for a, b in zip(left, right, strict=True)), 0.0)


def gradient(example: Example, weights) -> list[float]:
    loss_derivative = 2 * (dot(example.x, weights) - example.y)
    return [feature * loss_derivative for feature in example.x]


def as_arrays(examples) -> tuple[np.ndarray, np.ndarray]:
    return np.array([e.x for e in examples]), np.array([e.y for e in examples])


def residuals(examples, weights) -> np.ndarray:
    x, y = as_arrays(examples)
    return x @ weights - y


def gradients(examples, weights) -> np.ndarray:
    return as_arrays(examples)[0] * 2 * residuals(examples, weights)[:, None]


def mse(examples, weights) -> float:
    return float(np.mean(residuals(examples, weights) ** 2))


def least_squares(examples) -> np.ndarray:
    return np.linalg.lstsq(*as_arrays(examples), rcond=1e-9)[0]


def train(
    examples,
    optimizer,
    rate,
    epochs=3,
    blocks=10,
    momentum=0.9,
    weights=None,
    memory=None,
) -> list[Visit]:
    if not examples:
        return []
    w = list(weights or [0.0] * len(examples[0].x))
    opt_state = list(memory or [0.0] * len(w))
    sorted_examples = sorted(examples, key=lambda e: (e.row_id % blocks, e.row_id))
    by_block = group_by(
        sorted_examples, lambda e: None if optimizer == "batch" else e.row_id % blocks
    )
    trace = []
    for epoch in range(1, epochs + 1):
        for block_id, block in by_block.items():
            if optimizer in ("batch", "minibatch"):
                w = (w - rate * gradients(block, w).mean(axis=0)).tolist()
            else:
                for example in block:
                    w, opt_state = _apply_update(
                        optimizer, w, opt_state, gradient(example, w), rate, momentum
                    )
            trace.append(
                Visit(len(trace) + 1, epoch, block_id, len(block), w, opt_state)
            )
    return trace


def train_final_weights(examples, *args, **kwargs) -> list[float]:
    return train(examples, *args, **kwargs)[-1].weights


def _apply_update(optimizer, weights, opt_state, grad, rate, momentum):
    if optimizer == "sgd":
        step = [rate * g for g in grad]
    elif optimizer == "momentum":
        step = opt_state = [
            momentum * prev + rate * g for prev, g in zip(opt_state, grad)
        ]
    elif optimizer == "normalized":
        scale = rate * (1 / math.sqrt(dot(grad, grad) + 1e-8))
        step = [g * scale for g in grad]
    else:
        assert optimizer == "adagrad"
        opt_state = [prev + g * g for prev, g in zip(opt_state, grad)]
        step = [
            rate * g / math.sqrt(sum_squares + 1e-8)
            for g, sum_squares in zip(grad, opt_state)
        ]
    return [weight - delta for weight, delta in zip(weights, step)], opt_state
