"""Streaming ingestion into the block-partitioned training table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slopewise.operators.blocks import assign_blocks
from slopewise.operators.preparation import OUTCOME_COLUMN, check_examples, with_outcome
from slopewise.optimizers import DEFAULT_BLOCKS
from slopewise.storage.tables import Workspace
from slopewise.streaming.runner import process_available_data, deduplicate_stream


def ingest_examples(
    examples: DataFrame, width: int, workspace: Workspace, blocks: int = DEFAULT_BLOCKS
) -> DataFrame:
    """Append a stream of examples to the ``training`` table, partitioned by block, and return the full table.

    Rows are deduplicated by ``row_id``. Invalid examples are quarantined.
    """
    validated = with_outcome(
        check_examples(
            assign_blocks(deduplicate_stream(examples, "row_id"), blocks), width
        )
    )
    table = workspace.log(
        "training", validated.schema, partition_by=[OUTCOME_COLUMN, "block_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(
            batch.sortWithinPartitions(*table.partition_by, "row_id"), batch_id
        )

    process_available_data(validated, table, process_batch)
    return table.read()
