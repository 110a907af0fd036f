"""Train one online model per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.per_key import fit_online
from slopewise.storage.tables import Workspace
from slopewise.streaming.runner import process_available_data, deduplicate_stream
from slopewise.training_set import TrainingSet

_ORDER_COLUMNS = ("arrived_at", "row_id")


def fit_stream_per_key(
    arrivals: TrainingSet, key: str, workspace: Workspace, learning_rate: float
) -> DataFrame:
    """Score each row with its key's model, then update that model by SGD, and return the ``models`` table.

    Each model processes its rows in ``(arrived_at, row_id)`` order. The table has the key, ``weights``, ``n_rows``,
    ``squared_error`` and ``last``, the sort key of the last row processed. If a new row sorts before ``last``, its
    model is retrained from the ``examples`` table, which retains all rows. Spark's per-group state would send all rows
    of a hot key to one task; step maps distribute them across the cluster.
    """
    stream = deduplicate_stream(
        arrivals.rows.where(F.isnotnull(key)).select(
            key, *_ORDER_COLUMNS, "features", "label"
        ),
        "row_id",
    )
    history = workspace.log("examples", stream.schema)
    table = workspace.table(
        "models",
        f"`{key}` {dict(stream.dtypes)[key]}, weights array<double>, n_rows bigint, squared_error double, "
        "last struct<arrived_at: timestamp, row_id: bigint>",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history.append(batch, batch_id)
        rows = batch
        models = table.read()
        sort_key = F.struct(*_ORDER_COLUMNS)
        first_arrivals = batch.groupBy(key).agg(F.min(sort_key).alias("first"))
        out_of_order_keys = (
            models.join(first_arrivals, key).where("first < last").select(key)
        )
        if not out_of_order_keys.isEmpty():
            rows = batch.unionByName(
                history.read(range(batch_id)).join(out_of_order_keys, key, "semi")
            )
            models = models.join(out_of_order_keys, key, "anti")
        updated_models = fit_online(
            models,
            TrainingSet(rows, arrivals.width),
            key,
            _ORDER_COLUMNS,
            learning_rate,
        )
        table.upsert(
            updated_models.join(
                rows.groupBy(key).agg(F.max(sort_key).alias("last")), key
            ),
            key,
            batch_id,
        )

    process_available_data(stream, table, process_batch)
    return table.read()
