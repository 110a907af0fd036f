"""Default job settings. Learning rates are small because the features are unscaled, with values in the hundreds."""

from slopewise.optimizers import (
    Adagrad,
    Batch,
    MiniBatch,
    Momentum,
    Normalized,
    SampledMiniBatch,
    Sgd,
)

#: The default learning rate, a higher learning rate, and the normalized step length.
LEARNING_RATE = 2.5e-7
HIGH_LEARNING_RATE = 1e-6
STEP_LENGTH = 0.0025
#: Expected number of times each row is drawn when a block is resampled.
SAMPLE_FRACTION = 30.0

BATCH = Batch(LEARNING_RATE, epochs=20)
HIGH_RATE_BATCH = Batch(HIGH_LEARNING_RATE, epochs=10)
MINIBATCH = MiniBatch(LEARNING_RATE)
SAMPLED_MINIBATCH = SampledMiniBatch(HIGH_LEARNING_RATE, fraction=SAMPLE_FRACTION)
SGD = Sgd(LEARNING_RATE)
MOMENTUM = Momentum(LEARNING_RATE)
NORMALIZED = Normalized(STEP_LENGTH)
ADAGRAD = Adagrad(STEP_LENGTH)

BLOCKWISE_OPTIMIZERS = (MINIBATCH, SGD, MOMENTUM, NORMALIZED)
ALL_OPTIMIZERS = (BATCH, *BLOCKWISE_OPTIMIZERS)

#: Fixed weights for inspecting gradients: for flat rows, feature vectors, and each element of a wide vector.
FLAT_PROBE_WEIGHTS = (1.5, 1.0)
VECTOR_PROBE_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 13))
WIDE_PROBE_WEIGHT = 0.25

#: The block whose labels are held out from training for use as a test set.
HELD_OUT_BLOCK = 0
