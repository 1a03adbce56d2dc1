"""Change the number or sizes of a corpus's shards while moving as few bytes as possible.

A shard is a list of Parquet files. :mod:`tableferry.llm.transfers` plans the byte transfers, which are
then mapped to blocks of contiguous rows. A shard keeps its first blocks, so most of its files are
unchanged. Only files that lose rows are rewritten, and no text is shuffled. Existing files are never
modified or deleted, so the old layout remains readable until its owner drops it.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.files import ManagedFolder, read_text, write_text
from tableferry.llm.documents import PassthroughColumns, null_to_empty
from tableferry.llm.transfers import Transfer, plan_transfers
from tableferry.operators.ordered import OrderedGroups, total
from tableferry.operators.skew import lookup_join
from tableferry.scratch import materialize
from tableferry.session import create_small_df

MAX_BLOCK_ROWS = 1024
# Use blocks smaller than MAX_BLOCK_ROWS if a new shard would otherwise have fewer than this many.
BLOCKS_PER_SHARD = 4096


class ShardFile(NamedTuple):
    """A manifest entry for one Parquet file. Each document's size is its UTF-8 text length (0 if null) plus 1."""

    shard: int
    uri: str
    rows: int
    size: int


@dataclass(frozen=True)
class ShardManifest:
    """The manifest of a sharded corpus: one entry per non-empty file, in row order within each shard."""

    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_files(cls, parquet_df: DataFrame) -> ShardManifest:
        """Build a manifest with one shard per file, numbered in URI order, from a DataFrame read directly from Parquet."""
        file_stats = _collect_file_stats(parquet_df)
        return cls(
            parquet_df.schema,
            [file._replace(shard=shard) for shard, file in enumerate(file_stats)],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ShardManifest:
        """Load a manifest written by :meth:`save`."""
        manifest = json.loads(read_text(spark, path))
        return cls(
            StructType.fromJson(manifest["schema"]),
            [ShardFile(**file) for file in manifest["files"]],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the manifest to a new JSON file."""
        manifest = {
            "schema": self.schema.jsonValue(),
            "files": [file._asdict() for file in self.files],
        }
        write_text(spark, path, json.dumps(manifest))

    def sizes(self) -> dict[int, int]:
        """Return the size of each non-empty shard."""
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return dict(sizes)

    def equal_capacities(self, num_shards: int, slack: float = 0.0) -> dict[int, int]:
        """Return equal capacities for ``num_shards`` shards. ``slack`` adds fractional headroom to reduce data movement."""
        if num_shards < 1:
            raise ValueError("There must be at least one shard")
        base_capacity = -(-sum(file.size for file in self.files) // num_shards)
        return dict.fromkeys(
            range(num_shards), base_capacity + int(base_capacity * slack)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents, adding or overwriting ``shard`` and ``slot`` (the zero-based row index in the shard)."""
        row_counts, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        passthrough = self._open(spark, self.files)
        joined_df = lookup_join(
            passthrough.rows,
            create_small_df(spark, file_offsets, "uri string, shard int, first bigint"),
            ["uri"],
        )
        return passthrough.restored(
            joined_df.withColumn("slot", F.col("first") + F.col("row")), "shard", "slot"
        )

    def resharded(
        self,
        spark: SparkSession,
        capacities: Mapping[int, int],
        folder: str,
        zones: Mapping[int, Hashable] | None = None,
    ) -> ShardManifest:
        """Rewrite the affected files to a new subdirectory of ``folder`` and return the new manifest.

        Shards missing from ``capacities`` are emptied. Rows are moved whole and unchanged, including nulls and
        duplicates, so a shard can deviate from its planned size by up to one block per transfer. Identical
        texts are not colocated, so they can't skew a shard. An empty manifest is returned unchanged.
        """
        transfers = plan_transfers(self.sizes(), capacities, zones)
        source_shards = {
            transfer.origin
            for transfer in transfers
            if transfer.origin != transfer.destination
        }
        ranges = self._row_ranges(
            spark,
            [transfer for transfer in transfers if transfer.origin in source_shards],
            len(capacities),
        )
        uris_to_rewrite = {
            uri for uri, shard, destination, _, _ in ranges if shard != destination
        }
        if not uris_to_rewrite:
            return self

        passthrough = self._open(
            spark, [file for file in self.files if file.uri in uris_to_rewrite]
        )
        ranges_df = create_small_df(
            spark,
            ranges,
            "uri string, shard int, destination int, first bigint, last bigint",
        )
        file_ranges_df = ranges_df.groupBy("uri").agg(
            F.collect_list(F.struct("first", "last", "destination")).alias("ranges")
        )
        matching_range = F.filter(
            "ranges",
            lambda row_range: F.col("row").between(
                row_range["first"], row_range["last"]
            ),
        )[0]
        partition_col = _unique_column_name("shard", self.schema)
        assigned_df = lookup_join(passthrough.rows, file_ranges_df, ["uri"]).withColumn(
            partition_col, matching_range["destination"]
        )
        output_path = ManagedFolder(spark, folder.rstrip("/"), "shards").path
        passthrough.restored(assigned_df, partition_col).write.partitionBy(
            partition_col
        ).parquet(output_path)

        new_files = [
            file._replace(
                shard=int(
                    unquote(file.uri).split("/")[-2].removeprefix(f"{partition_col}=")
                )
            )
            for file in _collect_file_stats(
                spark.read.schema(self.schema).parquet(_escape_glob(output_path))
            )
        ]
        return ShardManifest(
            self.schema,
            [file for file in self.files if file.uri not in uris_to_rewrite]
            + new_files,
        )

    def _row_ranges(
        self, spark: SparkSession, transfers: Sequence[Transfer], num_shards: int
    ) -> list[tuple]:
        """Return ``(uri, shard, destination, first_row, last_row)`` ranges, at most one per file and transfer."""
        if not transfers:
            return []
        boundaries = defaultdict(list)
        cumulative_bytes = Counter()
        for origin, destination, size in sorted(
            transfers, key=lambda transfer: transfer.origin != transfer.destination
        ):
            cumulative_bytes[origin] += size
            boundaries[origin].append(
                {"end": cumulative_bytes[origin], "destination": destination}
            )
        files = [file for file in self.files if file.shard in boundaries]
        rows_per_shard = sum(file.rows for file in self.files) // num_shards
        rows_per_block = max(1, min(MAX_BLOCK_ROWS, rows_per_shard // BLOCKS_PER_SHARD))

        file_entries = [(file.uri, file.shard, i) for i, file in enumerate(files)]
        files_df = create_small_df(
            spark, file_entries, "uri string, shard int, file int"
        )
        locations_df = _get_row_locations(self._scan(spark, files))
        by_block = locations_df.groupBy(
            "uri", (F.col("row") - F.col("row") % rows_per_block).alias("first")
        )
        blocks_df = materialize(
            lookup_join(
                by_block.agg(F.sum("size").alias("size")), files_df, ["uri"]
            ).drop("uri")
        )
        running_totals_df = OrderedGroups(
            blocks_df, ["shard"], ["file", "first"]
        ).look_back(blocks_df, before=total(F.col("size")))

        plan_df = create_small_df(
            spark,
            boundaries.items(),
            "shard int, ends array<struct<end: bigint, destination: int>>",
        )
        matching_boundary = F.filter(
            "ends",
            lambda boundary: 2 * F.col("before") + F.col("size") <= 2 * boundary["end"],
        )[0]
        by_range = lookup_join(running_totals_df, plan_df, ["shard"]).groupBy(
            "file", matching_boundary["destination"]
        )
        ranges = by_range.agg(
            F.min("first"), F.max("first") + (rows_per_block - 1)
        ).collect()
        return [(files[i].uri, files[i].shard, *rest) for i, *rest in ranges]

    def _open(
        self, spark: SparkSession, files: Sequence[ShardFile]
    ) -> PassthroughColumns:
        """Read the given files, exposing each row's file ``uri`` and ``row`` index."""
        if not files:
            return PassthroughColumns(
                create_small_df(spark, [], self.schema),
                uri=F.lit(""),
                row=F.lit(0).cast("bigint"),
            )
        parquet_df = self._scan(spark, files)
        metadata = parquet_df.metadataColumn("_metadata")
        return PassthroughColumns(
            parquet_df, uri=metadata["file_path"], row=metadata["row_index"]
        )

    def _scan(self, spark: SparkSession, files: Sequence[ShardFile]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *[_escape_glob(unquote(file.uri)) for file in files]
        )


def _get_row_locations(parquet_df: DataFrame) -> DataFrame:
    metadata = parquet_df.metadataColumn("_metadata")
    size = F.octet_length(null_to_empty("text")).cast("bigint") + 1
    return parquet_df.select(
        metadata["file_path"].alias("uri"),
        metadata["row_index"].alias("row"),
        size.alias("size"),
    )


def _collect_file_stats(parquet_df: DataFrame) -> list[ShardFile]:
    stats_df = (
        _get_row_locations(parquet_df).groupBy("uri").agg(F.count("*"), F.sum("size"))
    )
    return sorted(ShardFile(0, *row) for row in stats_df.collect())


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _unique_column_name(name: str, schema: StructType) -> str:
    return (
        _unique_column_name(f"{name}_", schema)
        if name in map(str.lower, schema.names)
        else name
    )
