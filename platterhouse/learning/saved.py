"""Persistence for fitted model parameters and evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from platterhouse.operators.rows import create_small_df
from platterhouse.storage.tables import Warehouse

log = logging.getLogger(__name__)


class SavedModel:
    """Model artifacts under `models/<name>`, stored as plain Parquet tables so that any tool can score with them."""

    def __init__(self, spark: SparkSession, warehouse_dir: str | None, name: str):
        self._warehouse = Warehouse.at(spark, warehouse_dir)
        self._layer = f"models/{name}"

    def save(self, table_name: str, df: DataFrame) -> DataFrame:
        """Overwrite one of the model's tables and read it back."""
        return self._warehouse.table(self._layer, table_name).replace(df).read()

    def load(self, table_name: str) -> DataFrame:
        return self._warehouse.table(self._layer, table_name).read()

    def save_figures(self, table_name: str, values: Mapping[str, float | None]) -> None:
        """Save and log a small set of named values, such as coefficients or evaluation metrics."""
        log.info("%s %s: %s", self._layer, table_name, dict(values))
        self.save(
            table_name,
            create_small_df(
                self._warehouse.spark, values.items(), "name string, value double"
            ),
        )

    def load_figures(self, table_name: str) -> dict[str, float | None]:
        return dict(self.load(table_name).collect())
