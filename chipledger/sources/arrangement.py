"""Physical layout of a registry's large tables, designed for partition pruning and data skipping.

Rows are range-partitioned by chip id, which speeds up joins on the foreign key. Within a
partition, rows are sorted, one text column is also stored in normalized form, and one column has
Parquet Bloom filters. This speeds up point lookups and prefix searches.

    chips/write=v2-51c0ffee/id_range=65536/part-00000.parquet
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType

from chipledger.functions.text import plain

# Each write gets its own partition folder, so a single scan can read multiple writes.
WRITE_PARTITION = "write"
_ARRANGED_PATH = re.compile(
    rf"(.*)/{WRITE_PARTITION}=[^/]+(/\w+_range=-?\d+(/[^/]+)?)?"
)

# A range spans at least 2**16 ids. For larger ids, each power-of-two interval has 2**7 ranges.
_NARROWEST, _PER_DOUBLING = 16, 7
_ROWS_PER_GROUP, _GROUPS_PER_FILE = 1 << 20, 8
# Every table version is retained, so compression ratio matters more than compression speed.
COMPRESSION = "zstd"


def id_range(column: str) -> Column:
    """Return the lower bound of the range containing each id, or -1 for a null or negative id.

    Range width grows with the id. This caps the number of ranges at about 6,000 for any id
    distribution. In a table with many millions of dense ids, no range exceeds 1/128 of the rows.
    """
    quoted_column = f"`{column}`"
    shift_bits = f"greatest({_NARROWEST}, int(log2({quoted_column})) - {_PER_DOUBLING})"
    return F.expr(
        f"if({quoted_column} >= 0, shiftleft(shiftright({quoted_column}, {shift_bits}), {shift_bits}), -1L)"
    )


def is_arranged(rows: DataFrame) -> bool:
    """Return whether the rows were read from range-partitioned files with their pruning keys."""
    return WRITE_PARTITION in rows.columns


def rebalance_by_folder(rows: DataFrame, partition_key: Column) -> DataFrame:
    """Rebalance the rows by their output partition, given by `partition_key`.

    A skewed partition, such as the one for pets without a chip, is split into evenly sized tasks,
    and small partitions are coalesced.
    """
    return (
        rows.withColumn("_folder", partition_key)
        .hint("rebalance", "_folder")
        .drop("_folder")
    )


def group_by_table_folder(paths: Sequence[str]) -> dict[str, list[str]]:
    """Group range-partitioned paths by table folder. All other paths come last, under key ""."""
    groups = {}
    for path in paths:
        match = _ARRANGED_PATH.fullmatch(path)
        groups.setdefault(match[1] if match else "", []).append(path)
    return dict(sorted(groups.items(), reverse=True))


@dataclass(frozen=True)
class TableLayout:
    """A layout range-partitioned by `ranged_by`, sorted by `order`, with Bloom filters on `sought`.

    The derived keys `<ranged_by>_range` and `plain_<text>` are recomputed on every write.
    """

    ranged_by: str
    text: str
    order: tuple[str, ...]
    sought: str

    @property
    def key_types(self) -> dict[str, DataType]:
        """The names and types of the columns that this layout adds to a scan of the table."""
        normalized_column, partition_column = self._names
        return {
            normalized_column: StringType(),
            WRITE_PARTITION: StringType(),
            partition_column: LongType(),
        }

    @property
    def _names(self) -> tuple[str, str]:
        return f"plain_{self.text}", f"{self.ranged_by}_range"

    @property
    def folder(self) -> Column:
        """The expression that computes a row's range partition."""
        return id_range(self.ranged_by)

    def with_keys(self, rows: DataFrame) -> DataFrame:
        """Add the normalized text column and the range partition column."""
        normalized_column, partition_column = self._names
        return rows.withColumns(
            {normalized_column: plain(self.text), partition_column: self.folder}
        )

    def write(self, rows: DataFrame, path: str, is_clustered: bool = False) -> None:
        """Write the rows to a new folder, rebalancing them unless already clustered by range."""
        _, partition_column = self._names
        keyed_df = self.with_keys(
            rows if is_clustered else rebalance_by_folder(rows, self.folder)
        )
        options = {
            "maxRecordsPerFile": _ROWS_PER_GROUP * _GROUPS_PER_FILE,
            "parquet.block.row.count.limit": _ROWS_PER_GROUP,
            f"parquet.bloom.filter.enabled#{self.sought}": True,
            # A lookup of 1,000 values should still skip 90% of row groups.
            f"parquet.bloom.filter.fpp#{self.sought}": 0.0001,
            # Each candidate filter is half the previous size; Parquet keeps the smallest that fits.
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": 4 * _ROWS_PER_GROUP,
            f"parquet.bloom.filter.candidates.number#{self.sought}": 8,
        }
        writer = keyed_df.sortWithinPartitions(
            partition_column, *self.order
        ).write.options(**options)
        writer.parquet(path, partitionBy=partition_column, compression=COMPRESSION)
