"""Execution plans that run training as Spark jobs.

``ranges``
    Range-partitions the rows evenly in training order, using a sample of the ids.
``moments``
    Batch and mini-batch updates need only second moments, which are aggregated once for all epochs.
``affine``
    SGD and momentum updates are linear in the state, so any segment of rows reduces to one matrix.
    Segments are reduced in parallel and composed in order, which gives the sequential result.
``epochs``
    Builds a weight trace from the matrices produced by ``moments`` or ``affine``.
``relay``
    Normalized updates are nonlinear. Rows are prepared in parallel, then processed sequentially in bounded chunks.
``shooting``
    Adagrad is nonlinear but smooth. All segments run in parallel from estimated states until their boundaries match.
"""
