"""Skew-resistant window operations over ordered groups of any size.

A regular window sends an entire group to one task. Here, rows are range-partitioned into evenly
sized segments regardless of group boundaries. Windows run within each segment, and the carry-over
between a group's segments is computed from one summary row per group and segment.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from morada.functions.sql import with_columns, comma_separated, to_named_columns
from morada.session import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys`, which must be non-null, and sorted by `order`, which must have no ties."""

    segments: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        segments: int | None = None,
    ) -> Self:
        """Range-partition rows into segments. Boundaries are sampled, so materialize to keep them stable."""
        partitioned = df.repartitionByRange(
            *([segments] if segments else []), *keys, *order
        )
        return cls(
            materialize(with_columns(partitioned, _segment="spark_partition_id()")),
            keys,
            order,
        )

    def rows(self) -> DataFrame:
        """Return the rows, including any columns added so far."""
        return self.segments.drop("_segment")

    def where(self, condition: str) -> Self:
        """Filter the rows. Subsequent window operations see only the matching rows."""
        return replace(self, segments=self.segments.where(condition))

    def with_previous(self, column: str, name: str) -> Self:
        """Add the previous row's value of `column` (lag), or null for the first row of a group."""
        struct_expr = f"struct({column} AS value)"
        scanned = self._scan(
            inside=f"lag({struct_expr}) OVER ({self._rows_of_segment()})",
            summary=f"max_by({struct_expr}, struct({comma_separated(self.order)}))",
            carried=f"lag(_summary) OVER ({self._segments_of_group()})",
        )
        return self._finish(scanned, name, "coalesce(_inside, _carried).value")

    def with_position(self, name: str) -> Self:
        """Add each row's zero-based position within its group."""
        preceding_window = f"{self._segments_of_group()} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        scanned = self._scan(
            inside=f"row_number() OVER ({self._rows_of_segment()})",
            summary="count(*)",
            carried=f"sum(_summary) OVER ({preceding_window})",
        )
        return self._finish(scanned, name, "coalesce(_carried, 0L) + _inside - 1")

    def with_offset(self, size: str, name: str) -> Self:
        """Add the cumulative sum of `size` within each group, excluding the current row."""
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        scanned = self._scan(
            inside=f"sum({size}) OVER ({self._rows_of_segment()} {preceding_frame})",
            summary=f"sum({size})",
            carried=f"sum(_summary) OVER ({self._segments_of_group()} {preceding_frame})",
        )
        return self._finish(
            scanned, name, "coalesce(_carried, 0L) + coalesce(_inside, 0L)"
        )

    def _scan(self, inside: str, summary: str, carried: str) -> DataFrame:
        segment_keys = [*self.keys, "_segment"]
        summaries = self.segments.groupBy(*segment_keys).agg(
            *to_named_columns(_summary=summary)
        )
        carryovers = summaries.selectExpr(
            *segment_keys, f"{carried} AS _carried"
        ).where("_carried IS NOT NULL")
        # Safe to broadcast: only a segment's first group can start in an earlier segment,
        # so there is at most one carry-over row per partition.
        return with_columns(self.segments, _inside=inside).join(
            broadcast(carryovers), segment_keys, "left"
        )

    def _finish(self, scanned: DataFrame, name: str, expr: str) -> Self:
        return replace(
            self,
            segments=with_columns(scanned, **{name: expr}).drop("_inside", "_carried"),
        )

    def _rows_of_segment(self) -> str:
        return f"PARTITION BY {comma_separated(self.keys)}, _segment ORDER BY {comma_separated(self.order)}"

    def _segments_of_group(self) -> str:
        return f"PARTITION BY {comma_separated(self.keys)} ORDER BY _segment"
