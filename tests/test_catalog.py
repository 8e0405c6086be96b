"""Tests for the data dictionary, including reading it from the catalog in a separate session."""

from pyspark.sql.pandas.types import from_arrow_type

from platterhouse.definitions import get_definition_sql
from platterhouse.jobs.catalog import data_dictionary, warehouse_catalog
from platterhouse.plans.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from platterhouse.plans.models import LAYERS
from tests.support import collect_sorted, run_sql


def expected_entries(data_dir):
    for layer, models in LAYERS.items():
        for model in models:
            table = run_sql(get_definition_sql(model), data_dir)
            materialization = "table" if layer == "marts" else "view"
            for name, column in zip(table.column_names, table.columns, strict=True):
                data_type = from_arrow_type(
                    column.type, prefer_timestamp_ntz=True
                ).simpleString()
                yield model, name, layer, materialization, data_type, MODEL_DESCRIPTIONS[
                    model
                ], COLUMN_DESCRIPTIONS[
                    name
                ], len(
                    table
                ), column.null_count


def test_data_dictionary_is_unaffected_by_republishing_and_other_warehouses(
    spark, awkward_dir, empty_dir, tmp_path
):
    expected = sorted(expected_entries(awkward_dir))
    assert (
        collect_sorted(
            warehouse_catalog(
                spark, awkward_dir, str(tmp_path / "live"), "described_live"
            )
        )
        == expected
    )

    warehouse_catalog(spark, awkward_dir, str(tmp_path / "live"), "described_live")
    trial_catalog_df = warehouse_catalog(
        spark, empty_dir, str(tmp_path / "trial"), "described_trial"
    )
    assert collect_sorted(trial_catalog_df) == [
        (*entry[:-2], 0, 0) for entry in expected
    ]
    assert (
        collect_sorted(data_dictionary(spark.newSession(), "described_live"))
        == expected
    )
