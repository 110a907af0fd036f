"""Optimizer definitions and their hyperparameters.

All optimizers minimize the squared error of the prediction ``x @ b`` for features ``x``, label ``y`` and
weights ``b``. The per-example gradient is ``g = x * (2 * (x @ b - y))``. An epoch visits the
non-empty blocks (``row_id mod blocks``) in ascending order and their rows by ascending ``row_id``.
Optimizer state is carried across rows, blocks and epochs.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

DEFAULT_BLOCKS = 10
DEFAULT_EPOCHS = 3
DEFAULT_MOMENTUM = 0.9
DEFAULT_EPSILON = 1e-8
DEFAULT_SEED = 42


def require_positive(name: str, value: float | None) -> None:
    """Raise ``ValueError`` unless the value is finite and positive."""
    if value is None or not 0 < value < math.inf:
        raise ValueError(f"{name} must be finite and positive, not {value}")


def require_valid_momentum(value: float) -> None:
    """Raise ``ValueError`` unless the momentum coefficient is in ``[0, 1)``."""
    if not 0 <= value < 1:
        raise ValueError(f"momentum must be at least 0 and below 1, not {value}")


@dataclass(frozen=True)
class Optimizer:
    """Hyperparameters shared by all optimizers, validated on construction."""

    learning_rate: float
    epochs: int = DEFAULT_EPOCHS
    blocks: int = DEFAULT_BLOCKS

    name: ClassVar[str]
    #: Name of the auxiliary state vector stored alongside the weights, if any.
    memory: ClassVar[str | None] = None
    #: Whether the weights are updated per row, rather than per block or epoch.
    per_row: ClassVar[bool] = True

    def __post_init__(self) -> None:
        require_positive("learning_rate", self.learning_rate)
        require_positive("epochs", self.epochs)
        require_positive("blocks", self.blocks)

    @property
    def visited_blocks(self) -> int:
        """The number of blocks per epoch."""
        return self.blocks

    def replace(self, **settings: float) -> Self:
        """Return a copy of this optimizer with the given settings overridden."""
        return dataclasses.replace(self, **settings)

    def initial_state(self, width: int, start: Sequence[float] = ()) -> list[float]:
        """Return the initial weights followed by any auxiliary state, zero-padding ``start`` as needed."""
        size = 2 * width if self.memory else width
        if len(start) not in (0, width, size):
            raise ValueError(
                f"{self.name} on {width} features cannot start from {len(start)} numbers"
            )
        return [*map(float, start), *[0.0] * (size - len(start))]


@dataclass(frozen=True)
class Batch(Optimizer):
    """One update per epoch: ``b -= learning_rate * mean(g)`` over the whole table."""

    name = "batch"
    per_row = False

    @property
    def visited_blocks(self) -> int:
        return 1


@dataclass(frozen=True)
class MiniBatch(Optimizer):
    """One update per block: ``b -= learning_rate * mean(g)`` over the block."""

    name = "minibatch"
    per_row = False


@dataclass(frozen=True)
class SampledMiniBatch(Optimizer):
    """Mini-batch gradient descent that resamples each block with replacement in every epoch.

    ``fraction`` is the expected number of times each row is sampled and may exceed 1.
    """

    fraction: float = 1.0
    seed: int = DEFAULT_SEED

    name = "sampled_minibatch"
    per_row = False

    def __post_init__(self) -> None:
        super().__post_init__()
        require_positive("fraction", self.fraction)


@dataclass(frozen=True)
class Sgd(Optimizer):
    """One update per row: ``b -= learning_rate * g``."""

    name = "sgd"
    momentum: ClassVar[float] = 0.0


@dataclass(frozen=True)
class SerialSgd(Optimizer):
    """The ``Sgd`` update rule, applied sequentially row by row.

    Use it when long segments of rows have ``learning_rate * (x @ x) > 1``. Such rows amplify errors, so
    their composed step maps lose all precision even if the sequential run recovers on later rows.
    """

    name = "serial_sgd"


@dataclass(frozen=True)
class Momentum(Optimizer):
    """Classical momentum, per row: ``u = momentum * u + learning_rate * g``, then ``b -= u``."""

    momentum: float = DEFAULT_MOMENTUM

    name = "momentum"
    memory = "velocity"

    def __post_init__(self) -> None:
        super().__post_init__()
        require_valid_momentum(self.momentum)


@dataclass(frozen=True)
class Adaptive(Optimizer):
    """Base class for optimizers whose step size depends on the gradient, making their updates nonlinear."""

    epsilon: float = DEFAULT_EPSILON

    def __post_init__(self) -> None:
        super().__post_init__()
        require_positive("epsilon", self.epsilon)


@dataclass(frozen=True)
class Normalized(Adaptive):
    """Normalized gradient descent, per row: ``b -= g * learning_rate / sqrt(g @ g + epsilon)``."""

    name = "normalized"


@dataclass(frozen=True)
class Adagrad(Adaptive):
    """Per row and feature: ``s += g * g``, then ``b -= learning_rate * g / sqrt(s + epsilon)``.

    See Duchi, Hazan and Singer, JMLR 2011.
    """

    name = "adagrad"
    memory = "squares"


OPTIMIZERS = {
    cls.name: cls
    for cls in (
        Batch,
        MiniBatch,
        SampledMiniBatch,
        Sgd,
        SerialSgd,
        Momentum,
        Normalized,
        Adagrad,
    )
}

Runs = Optimizer | Iterable[Optimizer] | Mapping[str, Optimizer]


def to_named_runs(runs: Runs) -> dict[str, Optimizer]:
    """Return the runs keyed by name, using the optimizer names unless ``runs`` is already a mapping."""
    if isinstance(runs, Mapping):
        return dict(runs)
    optimizers = [runs] if isinstance(runs, Optimizer) else list(runs)
    named_runs = {optimizer.name: optimizer for optimizer in optimizers}
    if len(named_runs) < len(optimizers):
        raise ValueError(
            "several runs of one optimizer need names: pass them as a mapping"
        )
    return named_runs
