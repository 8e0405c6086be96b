"""Generate a data dictionary from the SQL catalog after a build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.types import StructField

from platterhouse.jobs.build import build
from platterhouse.operators.rows import union_by_name
from platterhouse.plans.models import LAYERS, Models
from platterhouse.session import map_concurrently
from platterhouse.storage.scratch import short_lived_scratch
from platterhouse.storage.tables import LOADED_AT, Warehouse


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Publish all models under the warehouse `name` and return the data dictionary, read from a new session."""
    warehouse = Warehouse.at(spark, warehouse_dir, name)
    with short_lived_scratch(spark):
        build(Models.read(spark, data_dir), warehouse)
    return data_dictionary(spark.newSession(), warehouse.name)


def data_dictionary(spark: SparkSession, warehouse_name: str) -> DataFrame:
    """Return one row per column of every published model, with its type, descriptions and null count.

    Everything is resolved through the catalog, so no paths are needed. Load timestamps are excluded, and
    empty models list their columns with counts of 0. Each model is scanned once.
    """
    layer_model_pairs = [(layer, model) for layer in LAYERS for model in LAYERS[layer]]
    return union_by_name(
        map_concurrently(
            spark,
            lambda pair: _build_dictionary_entries(spark, warehouse_name, *pair),
            layer_model_pairs,
        )
    )


def _build_dictionary_entries(
    spark: SparkSession, warehouse_name: str, layer: str, model: str
) -> DataFrame:
    qualified_name = f"`{warehouse_name}_{layer}`.{model}"
    table_metadata = spark.catalog.getTable(qualified_name)
    df = spark.table(qualified_name)

    def build_entry(field: StructField) -> Column:
        attributes = {
            "model": model,
            "column_name": field.name,
            "layer": layer,
            "kind": "view" if table_metadata.tableType == "VIEW" else "table",
            "data_type": field.dataType.simpleString(),
            "model_description": table_metadata.description,
            "column_description": field.metadata.get("comment"),
        }
        return struct(
            *(
                lit(value).cast("string").alias(name)
                for name, value in attributes.items()
            ),
            expr("count(*) AS row_count"),
            expr(f"count(*) - count(`{field.name}`) AS null_rows"),
        )

    return df.select(
        inline(
            array(
                *(build_entry(field) for field in df.schema if field.name != LOADED_AT)
            )
        )
    )
