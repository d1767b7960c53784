"""A cache of the raw time series, partitioned by day."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from yieldmart.operators.profiling import figures
from yieldmart.schemas import DATE, INPUT_TABLES, build_schema
from yieldmart.sinks.tables import PartitionedTable


class DayCache:
    """Read-through cache of daily points in ``folder``. The source time series is read only on a cache miss."""

    def __init__(
        self, spark: SparkSession, folder: str, open_series: Callable[[], DataFrame]
    ) -> None:
        self._table = PartitionedTable(
            spark, folder, build_schema(INPUT_TABLES["pool_points"], day=DATE)
        )
        self._open_series = open_series

    def get(self, day: date) -> tuple[DataFrame, bool]:
        """Return the points for ``day`` and whether the lookup was a cache hit.

        An entry is rebuilt if it is missing, is empty or contains points from another day. Days with no
        points are not cached, since their data may arrive late.
        """
        if self._holds(day):
            return self._entry(day), True
        points = self._open_series().filter(col("ts").startswith(day.isoformat()))
        if points.isEmpty():
            return points, False
        self.put(day, points)
        return self._entry(day), False

    def put(self, day: date, points: DataFrame) -> None:
        self._table.replace_slices(points.withColumn("day", lit(day)))

    def _entry(self, day: date) -> DataFrame:
        return self._table.read_slices([day]).drop("day")

    def _holds(self, day: date) -> bool:
        if not self._table.has_slice(day):
            return False
        matches_day = col("ts").startswith(day.isoformat())
        counts = figures(
            self._entry(day), points=count("*"), of_day=count_if(matches_day)
        )
        return 0 < counts["points"] == counts["of_day"]
