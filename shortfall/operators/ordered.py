"""Skew-resistant running aggregates over ordered groups.

A regular window sends each group to one task, which fails once a single drug accounts for a third
of the table. Here rows are range partitioned on both the group keys and the sort columns, so a large
group is split across normal-sized partitions (slices). Windows run within each slice and are merged
with partial aggregates from the group's other slices, held in a table with at most two rows per slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, spark_partition_id, xxhash64

from shortfall.runtime import materialize

# SQL templates that merge an aggregate within a slice with the same aggregate over other slices.
_MERGE_EXPRESSIONS = {
    "sum": "coalesce({inside}, 0) + coalesce({outside}, 0)",
    "max": "greatest({inside}, {outside})",
    "min": "least({inside}, {outside})",
}


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame that is grouped and ordered once, then reused for multiple running aggregates.

    >>> OrderedGroups.of(sales, ["shop"], ["day"]).preceding(sum={"sold_before": "amount"}).rows()
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: int
    is_windowed: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Group by ``keys`` (may be empty) and sort ascending by ``order_by``, which must be unique within a group."""
        # Order groups by their hash, which Spark sorts and compares much faster than strings.
        hashed = df.withColumn("_group", xxhash64(*keys) if keys else lit(0))
        partitioned = hashed.repartitionByRange("_group", *keys, *order_by)
        # Range boundaries are sampled, so materialize the result to keep them stable across later uses.
        sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
        num_slices = sliced.rdd.getNumPartitions()
        flagged = (
            _flag_boundary_groups(sliced)
            if keys and num_slices > 1
            else sliced.withColumn("_at_edge", lit(True))
        )
        return cls(flagged, keys, order_by, num_slices)

    def preceding(self, **aggregates: Mapping[str, str]) -> Self:
        """Add aggregates over the preceding rows in each group, excluding the current row.

        Each keyword is ``sum``, ``max`` or ``min`` and maps new column names to SQL expressions.
        For an empty window frame, ``sum`` is 0 and the others are null.
        """
        return self._add(aggregates, "ASC")

    def following(self, **aggregates: Mapping[str, str]) -> Self:
        """Add aggregates over the following rows in each group. See ``preceding``."""
        return self._add(aggregates, "DESC")

    def where(self, condition: str) -> Self:
        """Filter rows by a condition. Subsequent aggregates only include the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the aggregates added so far, dropping internal columns."""
        return self.sliced.drop("_group", "_slice", "_at_edge")

    def _add(self, aggregates: Mapping[str, Mapping[str, str]], direction: str) -> Self:
        agg_specs = [
            (name, func, expr)
            for func, columns in aggregates.items()
            for name, expr in columns.items()
        ]
        slice_window = _preceding_window_sql(
            ["_group", *self.keys, "_slice", "_at_edge"], self.order, direction
        )
        # Spark does not know that each slice is a partition, and would hash several slices into one.
        df = (
            self.sliced
            if self.is_windowed
            else self.sliced.repartitionById(max(self.slices, 1), "_slice")
        )
        df = df.selectExpr(
            "*",
            *(
                f"{func}({expr}) {slice_window} AS {name}"
                for name, func, expr in agg_specs
            ),
        )
        if self.slices > 1:
            join_condition = " AND ".join(
                f"{key} <=> _carried.{key}" for key in ("_slice", *self.keys)
            )
            df = df.join(
                broadcast(self._carried(agg_specs, direction)),
                F.expr(join_condition),
                "left",
            )
        merged_aggs = {
            name: F.expr(
                _MERGE_EXPRESSIONS[func].format(
                    inside=name,
                    outside=f"_carried.{name}" if self.slices > 1 else "NULL",
                )
            )
            for name, func, _ in agg_specs
        }
        return replace(
            self, sliced=df.withColumns(merged_aggs).drop("_carried"), is_windowed=True
        )

    def _carried(
        self, agg_specs: Sequence[tuple[str, str, str]], direction: str
    ) -> DataFrame:
        """Aggregate each slice's boundary groups over the slices that precede it in the sort direction."""
        partial_aggs = (
            self.sliced.where("_at_edge")
            .groupBy("_slice", *self.keys)
            .agg(
                *(F.expr(f"{func}({expr}) AS {name}") for name, func, expr in agg_specs)
            )
        )
        cross_slice_window = _preceding_window_sql(self.keys, ["_slice"], direction)
        running_aggs = (
            f"{func}({name}) {cross_slice_window} AS {name}"
            for name, func, _ in agg_specs
        )
        return partial_aggs.selectExpr("_slice", *self.keys, *running_aggs).selectExpr(
            "struct(*) AS _carried"
        )


def _flag_boundary_groups(sliced: DataFrame) -> DataFrame:
    """Flag the first and last group of each slice, the only ones that can span multiple slices."""
    bounds = sliced.groupBy("_slice").agg(
        F.expr("min(_group) AS _first"), F.expr("max(_group) AS _last")
    )
    is_boundary = F.expr("_group IN (_first, _last)")
    return (
        sliced.join(broadcast(bounds), "_slice")
        .withColumn("_at_edge", is_boundary)
        .drop("_first", "_last")
    )


def _preceding_window_sql(
    keys: Sequence[str], order_by: Sequence[str], direction: str
) -> str:
    partition_sql = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_sql = ", ".join(f"{name} {direction}" for name in order_by)
    return f"OVER ({partition_sql} ORDER BY {order_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
