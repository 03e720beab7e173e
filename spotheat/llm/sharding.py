"""Store a corpus in shards and rebalance it with minimal data movement.

Rows are moved in *blocks*: the rows of one shard whose texts fall in the same hash bucket. Large blocks are
split by text, so duplicate texts stay together unless their combined size exceeds a shard's capacity; only
then are they split by id. Files are range-partitioned by block, so a transfer touches few of them. Each
snapshot has a manifest listing its files. A new snapshot references unchanged files in place, and the
previous snapshot remains readable.

Only file names and the sizes of shards and of their few large parts are collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from spotheat.llm import corpus
from spotheat.llm.corpus import Columns, Scratch
from spotheat.llm.min_cost_flow import solve_min_cost_flow
from spotheat.sources.files import Folder

# Per-byte cost of moving data from a source shard to a target shard.
type Cost = Callable[[int, int], int]

_MANIFEST_FILE = "manifest.json"
_BLOCKS_PER_SHARD = 4096
_PARTS_PER_SHARD = 64
# A block or part counts as large if it exceeds this fraction of the smallest shard's capacity.
_LARGE_BLOCK_FRACTION = 1 / 16
_UNIT_KEYS = ["shard", "block", "part"]
_MOVE_SCHEMA = "shard int, block long, part long, target int"


def row_size(text: Column | str = "text") -> Column:
    """Return the text size in bytes, plus one byte for a separator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def any_move_costs_the_same(source: int, target: int) -> int:
    return int(source != target)


@dataclass(frozen=True)
class ShardedCorpus:
    """A snapshot of a sharded corpus. Its files store a ``shard`` number and the full original ``row``.

    All rows and columns are stored unchanged, including null or duplicate ids and null, duplicate or very
    long texts. Empty input produces a snapshot with no files.
    """

    spark: SparkSession
    files: list[str]
    schema: StructType
    file_bytes: int

    @classmethod
    def create(
        cls, docs: DataFrame, path: str, shards: int, file_bytes: int = 32 << 20
    ) -> ShardedCorpus:
        """Hash-partition ``docs`` by text into ``shards`` shards and write them to the new directory ``path``."""
        shard = pmod(F.hash("text"), lit(shards))
        rows = docs.select(shard.alias("shard"), struct("*").alias("row"))
        total_bytes = docs.agg(F.sum(row_size())).first()[0] or 0
        return cls(docs.sparkSession, [], rows.schema, file_bytes)._succeeded_by(
            [], rows, total_bytes, path
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ShardedCorpus:
        manifest = json.loads(Folder(spark, path).read_text(_MANIFEST_FILE))
        return cls(
            spark,
            manifest["files"],
            StructType.fromJson(manifest["schema"]),
            manifest["file_bytes"],
        )

    def read(self) -> DataFrame:
        """Read the rows with a ``shard`` column, which shadows any original column of that name."""
        stored_rows = self._scan(self.files)
        column_names = [
            name
            for name in self.schema["row"].dataType.names
            if name.lower() != "shard"
        ]
        return stored_rows.select(
            *(stored_rows["row"][name].alias(name) for name in column_names), "shard"
        )

    def reshard(
        self, weights: Sequence[float], path: str, cost: Cost = any_move_costs_the_same
    ) -> ShardedCorpus:
        """Write a snapshot to the new directory ``path``, with shard capacities proportional to ``weights``.

        Large duplicate groups and very long texts cannot be split, so they are assigned first. For the rest, a
        minimum-cost flow determines how many bytes each source shard sends to each target shard, at ``cost`` per
        byte, breaking ties in favor of lower shard numbers. These quotas are then filled with whole blocks, so
        each shard ends up within a few small blocks of its target size, unless an unsplittable unit does not fit.
        Only files with outgoing blocks are rewritten.
        """
        if not weights or min(weights) <= 0:
            raise ValueError("Every shard needs a positive weight.")
        with Scratch.open(self.spark, "resharding") as scratch:
            rows_with_file = self._scan(self.files).select(
                "*", col("_metadata.file_name").alias("file")
            )
            row_metadata = scratch.table(
                _with_block(rows_with_file)
                .withColumn("size", row_size("row.text"))
                .drop("row")
            )
            shard_sizes = dict(
                row_metadata.groupBy("shard")
                .agg(F.sum("size"))
                .orderBy("shard")
                .collect()
            )
            capacities = [
                math.floor(sum(shard_sizes.values()) * weight / sum(weights)) + 1
                for weight in weights
            ]
            splits = scratch.lookup(
                _plan_block_splits(row_metadata, capacities, scratch)
            )
            units = scratch.table(
                _with_part(row_metadata, splits)
                .groupBy(_UNIT_KEYS)
                .agg(F.sum("size").alias("size"))
            )
            moves = scratch.lookup(_plan_moves(units, shard_sizes, capacities, cost))
            by_file = (
                _with_part(row_metadata, splits)
                .join(moves, _UNIT_KEYS, "left")
                .groupBy("shard", "file")
            )
            affected_files = by_file.agg(
                F.sum("size").alias("size"), count("target").alias("leaving")
            ).filter("leaving > 0")
            affected_sizes = {
                (f"in_shard={row.shard}", row.file): row.size
                for row in affected_files.collect()
            }

            files_to_rewrite = {
                file
                for file in self.files
                if tuple(file.split("/")[-2:]) in affected_sizes
            }
            rows = _with_part(
                _with_block(self._scan(sorted(files_to_rewrite))), splits
            ).join(moves, _UNIT_KEYS, "left")
            rows = rows.select(coalesce("target", "shard").alias("shard"), "row")
            unchanged_files = [
                file for file in self.files if file not in files_to_rewrite
            ]
            return self._succeeded_by(
                unchanged_files, rows, sum(affected_sizes.values()), path
            )

    def _scan(self, files: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*files)
        )

    def _succeeded_by(
        self, unchanged_files: list[str], rows: DataFrame, total_bytes: int, path: str
    ) -> ShardedCorpus:
        """Write ``rows``, then commit a snapshot whose manifest lists the new files and ``unchanged_files``."""
        folder = Folder(self.spark, path)
        sort_keys = ["in_shard", "block", "spread"]
        partitioned = _with_block(rows).withColumn("in_shard", col("shard"))
        partitioned = partitioned.repartitionByRange(
            total_bytes // self.file_bytes + 1, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        with corpus.freeing_shuffles(self.spark):
            writer = partitioned.drop("digest", "block", "spread").write.partitionBy(
                "in_shard"
            )
            writer.parquet(folder.path("data"), compression="zstd")
        files = unchanged_files + sorted(
            map(unquote, self._scan([folder.path("data")]).inputFiles())
        )
        manifest = {
            "files": files,
            "schema": self.schema.jsonValue(),
            "file_bytes": self.file_bytes,
        }
        folder.create_text(_MANIFEST_FILE, json.dumps(manifest))
        return ShardedCorpus(self.spark, files, self.schema, self.file_bytes)


def _with_block(rows: DataFrame) -> DataFrame:
    digest = xxhash64("row.text")
    return rows.withColumns(
        {
            "digest": digest,
            "block": pmod(digest, _BLOCKS_PER_SHARD),
            "spread": xxhash64("row.doc_id"),
        }
    )


def _plan_block_splits(
    row_metadata: DataFrame, capacities: Sequence[int], scratch: Scratch
) -> DataFrame:
    """Return each large block's split count (``parts``) and the digests of hot texts too large for any shard (``crowds``)."""
    block_shares = row_metadata.groupBy("shard", "block").agg(
        (F.sum("size") / min(capacities)).alias("share")
    )
    num_parts = ceil(col("share") * _PARTS_PER_SHARD).alias("parts")
    large_blocks = scratch.lookup(
        block_shares.filter(col("share") > _LARGE_BLOCK_FRACTION).select(
            "shard", "block", num_parts
        )
    )
    text_sizes = (
        row_metadata.join(large_blocks, ["shard", "block"])
        .groupBy(*large_blocks.columns, "digest")
        .agg(F.sum("size").alias("size"))
    )
    hot_digests = collect_list(when(col("size") > max(capacities), col("digest")))
    return text_sizes.groupBy(large_blocks.columns).agg(hot_digests.alias("crowds"))


def _with_part(rows: DataFrame, splits: DataFrame) -> DataFrame:
    split_key = when(array_contains("crowds", col("digest")), col("spread")).otherwise(
        xxhash64("digest")
    )
    return rows.join(splits, ["shard", "block"], "left").withColumn(
        "part", pmod(split_key, coalesce("parts", lit(1)))
    )


def _plan_moves(
    units: DataFrame, shard_sizes: dict[int, int], capacities: list[int], cost: Cost
) -> DataFrame:
    """Return the block parts that move to another shard. A task loads only a few thousand sizes per source shard."""
    spark = units.sparkSession
    is_large = col("size") > min(capacities) * _LARGE_BLOCK_FRACTION
    unassigned_bytes = dict(shard_sizes)
    free_bytes = np.array(capacities)
    large_assignments = []
    for unit in units.filter(is_large).orderBy(desc("size"), *_UNIT_KEYS).collect():
        unassigned_bytes[unit.shard] -= unit.size
        target = _choose_target_shard(unit, unassigned_bytes, free_bytes, cost)
        free_bytes[target] -= unit.size
        large_assignments.append((*unit[: len(_UNIT_KEYS)], target))

    costs = np.array(
        [
            [cost(src, dst) for dst in range(len(free_bytes))]
            for src in unassigned_bytes
        ],
        np.int64,
    ).reshape(-1, len(free_bytes))
    quotas = dict(
        zip(
            unassigned_bytes,
            solve_min_cost_flow(
                np.array([*unassigned_bytes.values()]), free_bytes.clip(0), costs
            ),
        )
    )
    build_table = corpus.make_table_builder(spark, _MOVE_SCHEMA)
    small_units = units.filter(~is_large).groupBy("shard")
    small_assignments = small_units.applyInArrow(
        lambda key, group: build_table(
            _assign_first_fit(group, quotas[key[0].as_py()])
        ),
        _MOVE_SCHEMA,
    )
    assignment_columns = dict(
        zip(
            [*_UNIT_KEYS, "target"],
            np.array(large_assignments, np.int64).reshape(-1, len(_UNIT_KEYS) + 1).T,
        )
    )
    return small_assignments.union(
        spark.createDataFrame(build_table(assignment_columns))
    ).filter("target != shard")


def _choose_target_shard(
    unit: Row, unassigned_bytes: dict[int, int], free_bytes: np.ndarray, cost: Cost
) -> int:
    """Choose the shard that a large part overflows least. Ties go to its current shard, then the cheapest, then the emptiest."""

    def sort_key(target: int) -> tuple[int, bool, int, int]:
        overflow = max(unit.size - free_bytes[target], 0)
        return (
            overflow,
            target != unit.shard,
            cost(unit.shard, target),
            unassigned_bytes.get(target, 0) - free_bytes[target],
        )

    return min(range(len(free_bytes)), key=sort_key)


def _assign_first_fit(blocks: pa.Table, quotas: np.ndarray) -> Columns:
    """Assign blocks by first fit, preferring their current shard. Large blocks go first, then the rest in file order."""
    blocks = blocks.sort_by([("block", "ascending"), ("part", "ascending")])
    source = blocks["shard"][0].as_py()
    sizes = blocks["size"].to_numpy()
    targets = np.array(
        sorted(np.flatnonzero(quotas), key=lambda target: target != source)
    )
    free_bytes = quotas[targets]
    assignments = np.empty(len(sizes), np.int64)
    is_large = sizes > sizes.sum() / _PARTS_PER_SHARD / len(targets)
    for block in np.argsort(-sizes * is_large, kind="stable"):
        fits = free_bytes >= sizes[block]
        assignments[block] = fits.argmax() if fits.any() else free_bytes.argmax()
        free_bytes[assignments[block]] -= sizes[block]
    return corpus.to_column_dict(blocks) | {"target": targets[assignments]}
