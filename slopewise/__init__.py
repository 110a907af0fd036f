"""Least-squares linear regression using gradient descent on Spark."""

import sys

from pyspark import cloudpickle

from slopewise.operators.evaluation import error_report, mean_squared_errors, with_mse
from slopewise.operators.fitting import fit, fit_final, fit_in_stored_order, last_visits
from slopewise.operators.gradients import (
    gradient_totals,
    with_gradients,
    with_residuals,
)
from slopewise.operators.per_key import fit_per_key
from slopewise.operators.preparation import assemble, from_columns, from_vectors
from slopewise.optimizers import (
    Adagrad,
    Batch,
    MiniBatch,
    Momentum,
    Normalized,
    SampledMiniBatch,
    SerialSgd,
    Sgd,
)
from slopewise.training_set import TrainingSet

__all__ = [
    "Adagrad",
    "Batch",
    "MiniBatch",
    "Momentum",
    "Normalized",
    "SampledMiniBatch",
    "SerialSgd",
    "Sgd",
    "TrainingSet",
    "assemble",
    "error_report",
    "fit",
    "fit_final",
    "fit_in_stored_order",
    "fit_per_key",
    "from_columns",
    "from_vectors",
    "gradient_totals",
    "last_visits",
    "mean_squared_errors",
    "with_gradients",
    "with_mse",
    "with_residuals",
]

# Pickle the few functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
