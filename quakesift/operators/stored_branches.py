"""Forests too large for one machine: each tree's top levels are kept in memory and its subtrees are stored in a table.

The table holds one serialized subtree (``block``) per ``tree`` and top-level ``node``. For prediction it is split into
partitions of bounded size. Binned rows are shuffled to every partition that holds a subtree they reach, and each
partition returns only its summed votes.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from quakesift.functions.blocks import (
    matrix_to_lists,
    lists_to_matrix,
    group_indices_by_label,
    serialize_block,
    deserialize_blocks,
)
from quakesift.functions.gini import Tree, to_bins
from quakesift.operators.assembly import FEATURES_COLUMN
from quakesift.operators.binned_forest import broadcast_trees
from quakesift.runtime import Sized, materialize
from quakesift.settings import ROWS_PER_TASK

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Budgets for a voting task, as multiples of ``ROWS_PER_TASK``: bytes of stored subtrees and number of binned values.
_PART_BYTES = 256
_VALUES_PER_SALT = 256


def _deserialize_subtrees(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, int, Tree]]:
    for tree_no, node, block in zip(
        table["tree"].to_pylist(), table["node"].to_pylist(), table["block"]
    ):
        yield tree_no, node, Tree.from_level_order(deserialize_blocks([block]))


def assemble_trees(top_trees: Sequence[Tree], subtrees_df: DataFrame) -> list[Tree]:
    """Collect the subtrees to the driver and attach them to the top-level trees."""
    trees = list(top_trees)
    for tree_no, node, subtree in _deserialize_subtrees(
        subtrees_df.toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
    ):
        trees[tree_no] = trees[tree_no].graft(node, subtree)
    return trees


def sum_feature_importances(
    top_trees: Sequence[Tree], subtrees_df: DataFrame, num_features: int
) -> np.ndarray:
    """Sum the normalized feature importances of all trees, including their stored subtrees."""

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_no, _, subtree in _deserialize_subtrees(batch):
                yield pa.record_batch(
                    {
                        "tree": [tree_no] * num_features,
                        "feature": range(num_features),
                        "gain": subtree.gains(num_features),
                    }
                )

    gains = np.array([top_tree.gains(num_features) for top_tree in top_trees])
    subtree_gains_df = subtrees_df.mapInArrow(
        compute_gains, "tree bigint, feature bigint, gain double"
    )
    for tree_no, feature, gain in (
        subtree_gains_df.groupBy("tree", "feature").sum("gain").collect()
    ):
        gains[tree_no, feature] += gain
    return sum(tree_gains / (tree_gains.sum() or 1.0) for tree_gains in gains)


@dataclass(frozen=True)
class DistributedVoter:
    """Executor-side voting steps. Trees are partitioned into ``groups`` and their top-level leaves into ``shards``."""

    tops: Broadcast
    thresholds: list[list[float]]
    depth: int
    groups: int
    shards: int

    def _trees(self, group: int) -> Iterator[tuple[int, Tree]]:
        for tree_no in range(group, len(self.tops.value), self.groups):
            yield tree_no, Tree(**self.tops.value[tree_no])

    def _by_leaf(
        self, top_tree: Tree, bins: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        return group_indices_by_label(
            top_tree.descend(bins, np.arange(len(bins)), self.depth).astype(
                np.min_scalar_type(len(top_tree.child))
            )
        )

    def register(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize each batch as binned features for voting, plus the original rows to join the votes back to."""
        for batch in filter(len, batches):
            bins = pa.table(
                {
                    "bins": matrix_to_lists(
                        to_bins(
                            lists_to_matrix(batch[FEATURES_COLUMN]), self.thresholds
                        )
                    )
                }
            )
            yield pa.record_batch(
                {
                    "size": [len(batch)],
                    "bins": [serialize_block(bins)],
                    "waiting": [serialize_block(pa.table(batch))],
                }
            )

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each block's rows to the partitions they reach. ``places`` holds the row indices, or null for all rows."""
        field_types = {
            "block_no": pa.int64(),
            "part": pa.int64(),
            "places": pa.binary(),
            "bins": pa.binary(),
        }
        for batch in batches:
            for block_no, block in zip(batch["block_no"].to_pylist(), batch["bins"]):
                records = [
                    (block_no, *assignment) for assignment in self._shares(block)
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(records, pa.struct(field_types))
                )

    def _shares(
        self, block: pa.BinaryScalar
    ) -> Iterator[tuple[int, bytes | None, bytes]]:
        if self.shards == 1:
            yield from ((group, None, block.as_py()) for group in range(self.groups))
            return
        table = deserialize_blocks([block])
        bins = lists_to_matrix(table["bins"])
        for group in range(self.groups):
            shard_masks = np.zeros((self.shards, len(bins)), bool)
            for _, top_tree in self._trees(group):
                for node, leaf_rows in self._by_leaf(top_tree, bins):
                    shard_masks[node % self.shards, leaf_rows] = True
            for partition_id, row_indices in enumerate(
                map(np.flatnonzero, shard_masks), group * self.shards
            ):
                if len(row_indices):
                    yield partition_id, serialize_block(
                        pa.table({"place": row_indices})
                    ), serialize_block(table.take(row_indices))

    def vote(self, routed_blocks: pa.Table, subtrees: pa.Table) -> pa.Table:
        """Compute one forest partition's votes for each block routed to it."""
        if not len(routed_blocks):
            return routed_blocks.rename_columns({"bins": "votes"}).drop_columns(
                ["lane", "task"]
            )
        group, shard = divmod(routed_blocks["part"][0].as_py(), self.shards)
        bins = lists_to_matrix(deserialize_blocks(routed_blocks["bins"])["bins"])
        subtree_blocks = dict(
            zip(
                zip(subtrees["tree"].to_pylist(), subtrees["node"].to_pylist()),
                subtrees["block"],
            )
        )
        totals, column_major_bins = np.zeros(
            (len(bins), self.tops.value[0]["counts"].shape[1])
        ), np.asfortranarray(bins)
        for tree_no, top_tree in self._trees(group):
            votes = np.zeros(totals.shape, np.float32)
            for node, leaf_rows in self._by_leaf(top_tree, column_major_bins):
                if (tree_no, node) in subtree_blocks:
                    subtree = Tree.from_level_order(
                        deserialize_blocks([subtree_blocks[tree_no, node]])
                    )
                    leaves = subtree.descend(
                        bins.take(leaf_rows, axis=0),
                        np.arange(len(leaf_rows)),
                        self.depth,
                    )
                    votes[leaf_rows] = subtree.shares.take(leaves, axis=0)
                elif node % self.shards == shard:
                    votes[leaf_rows] = top_tree.counts[node]
            totals += votes
        end_offsets = np.cumsum(
            [len(deserialize_blocks([block])) for block in routed_blocks["bins"]]
        )
        vote_blocks = pa.array(
            [
                serialize_block(pa.table({"votes": matrix_to_lists(block_votes)}))
                for block_votes in np.split(totals, end_offsets[:-1])
            ]
        )
        return routed_blocks.select(["block_no", "part", "places"]).append_column(
            "votes", vote_blocks
        )

    def tally(
        self, schema: pa.Schema, block: pa.Table, partial_votes: pa.Table
    ) -> pa.Table:
        """Sum the votes from all partitions and append them to the block's original rows."""
        rows = deserialize_blocks(block["waiting"])
        partial_votes = partial_votes.sort_by("part")
        totals = np.zeros((len(rows), self.tops.value[0]["counts"].shape[1]))
        for index_block, vote_block in zip(
            partial_votes["places"], partial_votes["votes"]
        ):
            row_indices = (
                deserialize_blocks([index_block])["place"].to_numpy()
                if index_block.is_valid
                else slice(None)
            )
            totals[row_indices] += lists_to_matrix(
                deserialize_blocks([vote_block])["votes"]
            )
        return rows.append_column(schema.names[-1], matrix_to_lists(totals)).cast(
            schema
        )


def with_votes(
    df: DataFrame,
    top_trees: Sequence[Tree],
    subtrees: Sized,
    thresholds: list[list[float]],
    depth: int,
    output_column: str,
) -> DataFrame:
    """Add per-class votes: the class probabilities of the leaf that ``features`` reaches, summed over all trees."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    rows_per_task = ROWS_PER_TASK.get(spark)
    num_partitions = max(
        num_cores, math.ceil(subtrees.size / (rows_per_task * _PART_BYTES))
    )
    num_groups = min(num_partitions, len(top_trees))
    num_shards = math.ceil(num_partitions / len(top_trees))
    voter = DistributedVoter(
        broadcast_trees(spark, top_trees), thresholds, depth, num_groups, num_shards
    )

    serialized_df = df.mapInArrow(
        voter.register, "size bigint, bins binary, waiting binary"
    )
    blocks_df = materialize(
        serialized_df.withColumn("block_no", F.monotonically_increasing_id())
    )
    num_values = (blocks_df.agg(F.sum("size")).first()[0] or 1) * len(thresholds)
    num_salts = math.ceil(num_values / num_shards / (rows_per_task * _VALUES_PER_SALT))

    def cogroup_by_task(
        left: DataFrame,
        right: DataFrame,
        task_sql: str,
        func,
        schema: StructType | str,
        *keys: str,
    ) -> DataFrame:
        """Cogroup by explicit partition id. With about one group per core, hash partitioning would leave cores idle."""
        num_tasks = num_groups * num_shards * num_salts
        sides = (
            side.withColumn("task", F.expr(f"int(pmod({task_sql}, {num_tasks}))"))
            for side in (left, right)
        )
        left, right = (
            side.repartitionById(num_tasks, "task").groupBy("task", *keys)
            for side in sides
        )
        return left.cogroup(right).applyInArrow(
            lambda left_table, right_table: func(left_table, right_table), schema
        )

    routing_schema = "block_no bigint, part bigint, places binary"
    routed_df = blocks_df.select("block_no", "bins").mapInArrow(
        voter.send, f"{routing_schema}, bins binary"
    )
    routed_df = routed_df.withColumn(
        "lane", F.expr(f"pmod(xxhash64(block_no), {num_salts})")
    )
    partition_sql = f"tree % {num_groups} * {num_shards} + node % {num_shards}"
    all_salts_sql = f"explode(sequence(0L, {num_salts - 1}))"
    salted_subtrees_df = subtrees.frame.selectExpr(
        "*", f"{partition_sql} AS part", f"{all_salts_sql} AS lane"
    )
    partial_votes_df = cogroup_by_task(
        routed_df,
        salted_subtrees_df,
        f"part * {num_salts} + lane",
        voter.vote,
        f"{routing_schema}, votes binary",
    )
    output_schema = StructType(
        [*df.schema, StructField(output_column, ArrayType(DoubleType()))]
    )
    sum_votes = partial(voter.tally, to_arrow_schema(output_schema))
    return cogroup_by_task(
        blocks_df.select("block_no", "waiting"),
        partial_votes_df,
        "xxhash64(block_no)",
        sum_votes,
        output_schema,
        "block_no",
    )
