"""Where a lake's zones and tables live under one root URI."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.sinks.star import PriceStar, UserStar
from barlake.sinks.versioned import read_if_present
from barlake.sources.zone import read_zone, zone_path


@dataclass(frozen=True)
class Lake:
    """A lake root holding the silver and rejects zones, gold, the stars and the run log.

    ``root`` may be any Hadoop URI shared by the cluster.
    """

    root: str

    def _sub(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def silver_path(self) -> str:
        return zone_path(self.root, "silver")

    @property
    def rejects_path(self) -> str:
        return self._sub("rejects")

    @property
    def delivery_rejects_path(self) -> str:
        return self._sub("delivery_rejects")

    @property
    def gold_path(self) -> str:
        return self._sub("gold")

    @property
    def runs_path(self) -> str:
        return self._sub("runs")

    @property
    def star(self) -> PriceStar:
        return PriceStar(self._sub("star"))

    @property
    def users(self) -> UserStar:
        return UserStar(self._sub("users"))

    def silver(self, spark: SparkSession) -> DataFrame:
        """Every snapshot of the silver zone, duplicates kept."""
        return read_zone(spark, self.silver_path)

    def ensure_run_log(self, spark: SparkSession) -> None:
        """Create the empty run log when missing."""
        spark.createDataFrame([], schemas.RUN_LOG).write.mode("ignore").parquet(self.runs_path)

    def run_log(self, spark: SparkSession) -> DataFrame:
        runs = read_if_present(spark, self.runs_path, schemas.RUN_LOG)
        return runs if runs is not None else spark.createDataFrame([], schemas.RUN_LOG)

    def record_run(
        self, spark: SparkSession, run_date, list_name: str, n_quotes: int, max_fact_id: int
    ) -> None:
        spark.createDataFrame(
            [(run_date, list_name, n_quotes, max_fact_id, True)], schemas.RUN_LOG
        ).write.mode("append").parquet(self.runs_path)
