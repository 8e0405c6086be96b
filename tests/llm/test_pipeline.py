"""Test the corpus queries and pipeline on sample tables, edge cases and empty input."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from platterhouse.llm import queries
from platterhouse.llm.mixing import mix_sources
from platterhouse.operators.rows import create_small_df
from platterhouse.storage.scratch import materialize
from tests.llm import plain
from tests.support import collect_sorted

COLUMNS = f"{plain.DOCUMENT_SCHEMA}, n_chars bigint"


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    """Return the input and output DataFrames of each stage, keyed by stage name."""
    docs = queries.read_table(spark, sample_dir, "documents")
    stage_dfs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = (docs, docs := materialize(stage(spark, docs, sample_dir)))
    return stage_dfs


def test_detects_toxicity_in_held_out_documents(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.8


@pytest.mark.parametrize(
    "query",
    [
        queries.document_shards,
        queries.pseudonymized_documents,
        queries.quality_verdicts,
        queries.url_verdicts,
    ],
)
def test_sql_operators_use_no_python_udfs(spark, sample_root, query):
    plan = (
        query(spark, str(sample_root / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_all_stages_except_last_preserve_schema(stages):
    assert [
        output_df.dtypes == input_df.dtypes for input_df, output_df in stages.values()
    ] == [True] * 4 + [False]


def test_drops_toxic_documents_and_keeps_clean_ones(spark, sample_dir, stages):
    retained_df = stages["toxicity"][1].select("doc_id", lit(1).alias("kept"))
    labelled_df = (
        queries.read_table(spark, sample_dir, "labels")
        .join(retained_df, "doc_id", "left")
        .fillna(0)
    )
    retention_rates = dict(labelled_df.groupBy("toxic").avg("kept").collect())
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.15


def test_deduplication_keeps_lowest_doc_id_per_component(stages):
    input_df, output_df = stages["near_duplicates"]
    canonical_ids = {
        (component,)
        for _, _, component in plain.jaccard_components(
            collect_sorted(input_df, "doc_id", "text")
        )
    }
    assert (
        collect_sorted(output_df, "doc_id") == sorted(canonical_ids)
        and len(canonical_ids) < input_df.count()
    )


def test_pseudonymizes_emails_and_preserves_text_without_pii(stages):
    input_df, output_df = stages["pii"]
    unchanged_df = input_df.intersectAll(output_df)
    assert output_df.count() == input_df.count() > unchanged_df.count()
    assert unchanged_df.where("text LIKE '%@%example.com%'").isEmpty()
    assert input_df.subtract(output_df).where("NOT text RLIKE '[0-9@]'").isEmpty()


def test_mixing_balances_sources_and_every_row_is_tokenized(stages):
    input_sizes, output_sizes = (
        docs.groupBy("source").sum("n_chars").toPandas().iloc[:, 1]
        for docs in stages["mixing"]
    )
    assert output_sizes.std() < 0.9 * input_sizes.std()
    assert collect_sorted(
        stages["bpe"][1].where("n_tokens = size(ids)"), "doc_id"
    ) == collect_sorted(stages["bpe"][0], "doc_id")


def test_tokenized_output_preserves_mixture_order(spark, sample_dir, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    mixture = mix_sources(
        queries.read_table(session, sample_dir, "documents"),
        max_epochs=queries.MAX_EPOCHS,
    )
    expected_rows = sorted(
        mixture.rows.select("position", "source", "doc_id").collect()
    )
    assert [
        row.doc_id for row in corpus_pipeline.run(session, sample_dir).collect()
    ] == [row.doc_id for row in expected_rows]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name):
    create_small_df(
        spark, [(1, 0), (None, None)], "doc_id bigint, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    rows = [
        (None,) * 5,
        (1, "", None, None, 0),
        (2, plain.random_text(0, 100_000), "en", None, None),
    ]
    rows += [(3, "twice", "en", None, 5)] * 2
    docs = create_small_df(spark, rows, COLUMNS).withColumns(
        dict.fromkeys(["score", "ids", "row", "n_tokens"], lit("x"))
    )
    ids = [
        doc_id
        for (doc_id,) in collect_sorted(
            dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)), "doc_id"
        )
    ]
    assert ids == [None, 1, 2, 3] + [3] * (name != "near_duplicates")


def test_handles_empty_input(spark, tmp_path):
    create_small_df(spark, [], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
