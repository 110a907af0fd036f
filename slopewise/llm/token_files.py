"""Store a tokenized corpus as flat binary files that a training data loader can memory-map.

The corpus is a sequence of parts, each consisting of three headerless little-endian files:

``<part>.tokens``
    The documents' concatenated token ids: unsigned 16-bit integers, or 32-bit for a larger vocabulary.
``<part>.offsets``
    The ``n_documents + 1`` document boundaries in the token file, as unsigned 64-bit integers.
``<part>.ids``
    Each document's ``doc_id`` as a signed 64-bit integer. Documents with a null id come last and have no entry.

The Parquet table ``manifest`` lists the parts in order. Its ``first_token`` and ``first_document`` columns are prefix
sums that convert positions in a part to positions in the corpus. Each task attempt uses unique file names and Spark
commits the manifest last, so files from failed attempts are never listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewise.llm.corpus import record, sanitized_text
from slopewise.llm.support.spans import as_binaries
from slopewise.llm.support.tasks import broadcast, portions, rebatch_by_text_size
from slopewise.llm.tokenization import Encoder
from slopewise.storage.folders import qualify_path

#: A part is closed once it holds at least this many tokens.
PART_TOKENS = 1 << 28

_Encoded = tuple[pa.Array, np.ndarray, np.ndarray]


class TokenFilePart(NamedTuple):
    """The arrays stored in one part. Document ``i`` is ``tokens[offsets[i] : offsets[i + 1]]``."""

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    part_tokens: int = PART_TOKENS,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order, and return the manifest.

    All rows are written, including duplicates. Ties are broken by a hash of the text, and null ids sort last. A
    null or empty text produces only ``end_id``, and a document is never split across parts. Other columns are
    ignored, and empty input produces an empty manifest. The write fails if the folder already has a manifest.
    """
    spark = docs.sparkSession
    folder, encoder = qualify_path(spark, folder), Encoder(tokenizer_file, end_id)
    token_type = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    encoder_bc = broadcast(spark, encoder)

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"], *encoder_bc.value.encode(batch["text"]))
            for batch in rebatch_by_text_size(batches)
        )
        for first in encoded:
            yield pa.RecordBatch.from_pylist(
                [_write_part(folder, chain([first], encoded), token_type, part_tokens)]
            )

    sorted_df = (
        docs.select(record(), sanitized_text())
        .repartitionByRange("record")
        .sortWithinPartitions("record")
    )
    parts_df = sorted_df.select("record.doc_id", "text").mapInArrow(
        write_parts, "part string, token_type string, n_documents long, n_tokens long"
    )
    cumulative_window = Window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    manifest_df = parts_df.withColumn("place", F.monotonically_increasing_id()).select(
        *parts_df.columns,
        (F.sum("n_documents").over(cumulative_window) - F.col("n_documents")).alias(
            "first_document"
        ),
        (F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")).alias(
            "first_token"
        ),
    )
    manifest_df.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of little-endian unsigned 32-bit integers, regardless of the width on disk.
    """
    folder = qualify_path(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            tokens, offsets, doc_ids = open_part(
                folder, entry["part"], entry["token_type"]
            )
            offsets = offsets.astype(np.int64)
            doc_ids = pa.concat_arrays(
                [
                    pa.array(doc_ids),
                    pa.nulls(entry["n_documents"] - len(doc_ids), pa.int64()),
                ]
            )
            for rows in portions(offsets):
                bounds = offsets[rows.start : rows.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[rows],
                        "start": entry["first_token"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "token_ids": as_binaries(
                            tokens[bounds[0] : bounds[-1]].astype("<u4"),
                            bounds - bounds[0],
                        ),
                    }
                )

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def open_part(folder: str, part: str, token_type: str) -> TokenFilePart:
    """Load a part's arrays, memory-mapping local files and reading remote files in full."""
    file_system, root = _resolve_filesystem(folder)

    def load_array(suffix: str, data_type: str) -> np.ndarray:
        opener = (
            pa.memory_map
            if isinstance(file_system, fs.LocalFileSystem)
            else file_system.open_input_file
        )
        with opener(f"{root}/{part}.{suffix}") as file:
            return np.frombuffer(file.read_buffer(), data_type)

    return TokenFilePart(
        load_array("tokens", token_type),
        load_array("offsets", "<u8"),
        load_array("ids", "<i8"),
    )


def _write_part(
    folder: str, encoded: Iterable[_Encoded], token_type: str, part_tokens: int
) -> dict:
    """Stream documents into a new part until it reaches ``part_tokens``, and return its manifest entry."""
    file_system, root = _resolve_filesystem(folder)
    file_system.create_dir(root)
    part = uuid.uuid4().hex
    n_documents = 0
    n_tokens = 0
    with (
        file_system.open_output_stream(f"{root}/{part}.tokens") as token_file,
        file_system.open_output_stream(f"{root}/{part}.offsets") as offset_file,
        file_system.open_output_stream(f"{root}/{part}.ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for doc_ids, tokens, bounds in encoded:
            token_file.write(tokens.astype(token_type))
            offset_file.write((n_tokens + bounds[1:]).astype("<u8"))
            id_file.write(doc_ids.drop_null().to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(doc_ids), n_tokens + len(tokens)
            if n_tokens >= part_tokens:
                break
    return {
        "part": part,
        "token_type": token_type,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    uri = urlsplit(folder, allow_fragments=False)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), uri.path
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
