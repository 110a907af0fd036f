"""Group near-duplicate documents using an inverted-index join on MinHash signature coordinates.

1. Identical texts are deduplicated into one node, which is indexed by each (coordinate, value) pair of its signature.
2. Signatures with T collisions must collide outside their T - 1 longest posting lists. Prefix filtering skips those
   lists and keeps the rest as the node's prefix (Sarawagi and Kirpal, 2004; Li, Lu and Lu, 2008). Most nodes share
   none of their remaining lists and need no further work.
3. The other nodes are partitioned into bounded-size cells by anchor, the most central node on their lists. Each cell
   merges its lists, counts collisions and verifies pairs on the full sets (see ``MinHashConfig.merge_linked``).
4. A list is resolved if all its nodes were in one cell or are now in one group. For unresolved lists, cells of nodes
   outside the main group are compared with the other cells, so every candidate pair across groups is checked.

Tasks emit only group merges. A million near duplicates therefore cost a million comparisons, spread over many
cells, and candidate pairs are never materialized.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.llm.corpus import digest, to_keyed_rows, record, sanitized_text
from slopewise.llm.minhash import MinHashConfig
from slopewise.llm.support.components import merge_connected_components
from slopewise.llm.support.files import with_sized_output
from slopewise.llm.support.spans import as_lists, as_structs
from slopewise.llm.support.tasks import apply_text_udf
from slopewise.storage.folders import Materializer, materialize, scratch_tables

#: Approximate number of shingles and signature values per cell.
CELL_SIZE = 250_000


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The whole text is split into words on ASCII whitespace, with A to Z lowercased. ``component_id`` is the smallest id
    in the connected component, and ``kept`` flags the document with that id. A null or blank text has no shingles and
    matches nothing. A row with a null id is matched like any other, but is kept only if every id in its group is null,
    in which case ``component_id`` is null too. Ties between ids are broken by text hash, and duplicate rows get the
    same result. Other columns are ignored, and empty input returns no rows.
    """
    return _with_canonical_records(docs, minhash, cell_size).select(
        "record.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.expr("record = keeper as kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicate_groups`, with all columns. Duplicate rows appear once."""
    canonical_records = _with_canonical_records(docs, minhash, cell_size).where(
        "record = keeper"
    )
    return (
        to_keyed_rows(docs)
        .join(canonical_records, "record", "semi")
        .dropDuplicates(["record"])
        .select("row.*")
    )


def _with_canonical_records(
    docs: DataFrame, minhash: MinHashConfig, cell_size: int
) -> DataFrame:
    """Return each row's ``record`` and ``n_shingles``, with its group's canonical (smallest) record as ``keeper``."""
    rows = docs.select(
        record(), digest(sanitized_text()).alias("digest"), sanitized_text()
    )
    with scratch_tables(docs.sparkSession) as materialize_temp:
        nodes = materialize_temp(_build_nodes(rows, minhash))
        filtered_nodes = _apply_prefix_filter(nodes, minhash).join(
            nodes.select("node", "record", "n_shingles"), "node"
        )
        candidates = materialize_temp(
            filtered_nodes.join(rows.select("record", "text"), "record")
            .dropDuplicates(["record"])
            .select(
                "node",
                "prefix",
                "merit",
                (F.col("n_shingles") + minhash.coordinates).alias("size"),
                "text",
            )
        )
        groups = _cluster_nodes(
            candidates,
            minhash,
            cell_size,
            with_sized_output(materialize_temp, candidates.count()),
        )
        group_members = groups.join(nodes.select("node", "record"), "node")
        canonical_by_node = group_members.join(
            group_members.groupBy("group").agg(F.min("record").alias("keeper")), "group"
        )
        canonical_by_digest = with_sized_output(materialize, nodes.count())(
            nodes.join(
                canonical_by_node.select("node", "keeper"), "node", "left"
            ).select(
                "digest", "n_shingles", F.coalesce("keeper", "record").alias("keeper")
            )
        )
    canonical_record = F.expr("if(n_shingles > 0, keeper, record) as keeper")
    return rows.join(canonical_by_digest, "digest").select(
        "record", "n_shingles", canonical_record
    )


def _build_nodes(rows: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id, its smallest record and its MinHash signature."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, bounds = minhash.shingle_sets(texts)
        values = minhash.signatures(shingles, bounds).ravel()
        signatures = as_lists(values, minhash.coordinates * np.arange(len(texts) + 1))
        return as_structs(n_shingles=np.diff(bounds), signature=signatures)

    sketches = rows.withColumn(
        "sketch",
        apply_text_udf(compute_sketches, "n_shingles long, signature array<long>"),
    )
    distinct_texts = sketches.groupBy("digest").agg(
        F.min("record").alias("record"), F.first("sketch").alias("sketch")
    )
    return distinct_texts.select(
        F.monotonically_increasing_id().alias("node"), "digest", "record", "sketch.*"
    )


def _apply_prefix_filter(nodes: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return the nodes that can reach the collision threshold, with their shortest shared posting lists as ``prefix``.

    ``merit`` ranks nodes by their total collisions with all others, so a group's most central node ranks highest.
    """
    values = nodes.where("n_shingles > 0").select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = values.select("node", F.xxhash64("coordinate", "value").alias("list"))
    shared_lists = (
        postings.groupBy("list").agg(F.count("*").alias("length")).where("length > 1")
    )
    by_node = (
        postings.join(shared_lists, "list")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "list"))).alias("lists"),
            F.sum("length").alias("total"),
        )
    )
    prefix_length = F.size("lists") - (minhash.min_collisions - 1)
    return by_node.where(prefix_length > 0).select(
        "node",
        F.slice("lists.list", 1, prefix_length).alias("prefix"),
        F.struct("total", "node").alias("merit"),
    )


def _cluster_nodes(
    candidates: DataFrame,
    minhash: MinHashConfig,
    cell_size: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Cluster the candidates into connected components and return the ``group`` of each ``node``."""
    postings = candidates.select(
        "node", "size", "merit", F.explode("prefix").alias("list")
    )
    central_nodes = postings.groupBy("list").agg(F.max("merit").alias("best"))
    node_anchors = (
        postings.join(central_nodes, "list")
        .groupBy("node", "size")
        .agg(F.max("best")["node"].alias("anchor"))
    )
    initial_cells = materialize_temp(_assign_cells(node_anchors, ["anchor"], cell_size))

    block_assignments = initial_cells.select(
        F.col("cell").alias("meeting"),
        F.explode(F.array("node", "anchor")).alias("node"),
    ).distinct()
    edges = _find_cross_cell_edges(
        block_assignments.withColumn("group", F.col("node")), candidates, minhash
    )
    node_groups = materialize_temp(
        merge_connected_components(
            initial_cells.withColumn("group", F.col("node")),
            "group",
            edges,
            materialize_temp,
        )
    )

    unresolved_nodes = materialize_temp(
        _find_unresolved_nodes(
            node_groups.join(candidates.select("node", "merit", "prefix"), "node")
        )
    )
    if not unresolved_nodes.isEmpty():
        cells = materialize_temp(
            _assign_cells(unresolved_nodes, ["main", "stray"], cell_size)
        )
        node_groups = merge_connected_components(
            node_groups,
            "group",
            _find_cross_cell_edges(
                _plan_cross_cell_comparisons(cells), candidates, minhash
            ),
            materialize_temp,
        )
    return node_groups.select("node", "group")


def _assign_cells(nodes: DataFrame, keys: list[str], cell_size: int) -> DataFrame:
    """Add a ``cell`` column that hash-partitions nodes with the same keys into cells of about ``cell_size``."""
    cell_counts = nodes.groupBy(*keys).agg(
        F.ceil(F.sum("size") / cell_size).alias("n_cells")
    )
    cell = F.struct(*keys, F.pmod(F.xxhash64("node"), "n_cells").alias("part"))
    return nodes.join(cell_counts, keys).withColumn("cell", cell).drop("n_cells")


def _find_unresolved_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes on posting ``lists`` that span both multiple cells and multiple groups.

    ``stray`` flags a node outside the main group of any of those lists. ``main`` is the main group of its longest list.
    """
    postings = nodes.withColumn("list", F.explode("prefix"))
    list_stats = postings.groupBy("list").agg(
        F.struct(
            F.count("*").alias("length"), F.max_by("group", "merit").alias("group")
        ).alias("main"),
        F.expr("min(group) != max(group) and min(cell) != max(cell)").alias("is_open"),
    )
    return (
        postings.join(list_stats.where("is_open"), "list")
        .groupBy("node", "size", "group")
        .agg(
            F.collect_list("list").alias("lists"),
            F.max("main")["group"].alias("main"),
            F.bool_or(F.col("group") != F.col("main.group")).alias("stray"),
        )
    )


def _plan_cross_cell_comparisons(cells: DataFrame) -> DataFrame:
    """Pair each cell of ``stray`` nodes with every cell that has a different group on a shared posting list.

    Each pair forms a comparison block (``meeting``) that contains only the nodes on those lists.
    """
    cell_postings = (
        cells.withColumn("list", F.explode("lists"))
        .groupBy("list", "cell")
        .agg(
            F.when(F.min("group") == F.max("group"), F.min("group")).alias("only_group")
        )
    )
    outlier_postings = cell_postings.where("cell.stray").toDF(
        "list", "guest", "guest_group"
    )
    cell_pairs = (
        outlier_postings.join(cell_postings, "list")
        .where("(guest_group = only_group) is not true")
        .groupBy(
            F.array_distinct(F.sort_array(F.array("guest", "cell"))).alias("meeting")
        )
        .agg(F.collect_set("list").alias("agenda"))
    )
    block_nodes = cell_pairs.withColumn("cell", F.explode("meeting")).join(
        cells, "cell"
    )
    return block_nodes.where(F.arrays_overlap("lists", "agenda")).select(
        "meeting", "node", "group"
    )


def _find_cross_cell_edges(
    block_assignments: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return edges between groups connected by near duplicates within each comparison block (``meeting``)."""

    def find_block_edges(members: pa.Table) -> pa.Table:
        members = (
            members.sort_by([("total", "descending")]).combine_chunks().to_batches()[0]
        )
        old_groups = members["group"].to_numpy()
        new_groups = minhash.merge_linked(
            members["text"], members["prefix"], old_groups
        )
        edges = np.unique(
            np.stack([old_groups, new_groups])[:, old_groups != new_groups], axis=1
        )
        return pa.table({"one": edges[0], "other": edges[1]})

    members = block_assignments.join(candidates, "node").select(
        "meeting", "group", "merit.total", "prefix", "text"
    )
    return members.groupBy("meeting").applyInArrow(
        find_block_edges, "one long, other long"
    )
