"""Parsing and validation of training requests from a manually maintained settings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from slopewise.optimizers import (
    DEFAULT_BLOCKS,
    DEFAULT_EPOCHS,
    DEFAULT_MOMENTUM,
    Batch,
    MiniBatch,
    Momentum,
    Normalized,
    Optimizer,
    Sgd,
    require_valid_momentum,
)

SUPPORTED_OPTIMIZERS = {
    cls.name: cls for cls in (Batch, MiniBatch, Sgd, Momentum, Normalized)
}


def read_requests(
    settings_df: DataFrame,
) -> tuple[dict[int, Optimizer], dict[int, str]]:
    """Return optimizers for the valid requests and error messages for the rest, both keyed by ``run_id``."""
    optimizers, errors = {}, {}
    for request in settings_df.collect():
        try:
            optimizers[request.run_id] = _build_optimizer(request)
        except ValueError as error:
            errors[request.run_id] = str(error)
    return optimizers, errors


def _build_optimizer(request: Row) -> Optimizer:
    optimizer_cls = SUPPORTED_OPTIMIZERS.get(
        (request.optimizer or "").strip(" ").lower()
    )
    if optimizer_cls is None:
        raise ValueError(f"unknown optimizer {request.optimizer!r}")
    momentum = DEFAULT_MOMENTUM if request.momentum is None else request.momentum
    require_valid_momentum(momentum)
    return optimizer_cls(
        request.learning_rate,
        DEFAULT_EPOCHS if request.epochs is None else request.epochs,
        DEFAULT_BLOCKS if request.blocks is None else request.blocks,
        **({"momentum": momentum} if optimizer_cls is Momentum else {}),
    )
