"""End-to-end pipeline tests on a synthetic corpus with toxic text, duplicates and benchmark contamination."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tapehouse.sources.tables import read_with_inferred_schema, get_table_path
from tests.builders import column, make_df, rows
from tests.llm.corpus import make_documents_df, replace_words, generate_text

ITEM = generate_text("item", 25)
ESSAY = generate_text("essay", 200)
EDGE_CASE_TEXTS = {
    900: f"{generate_text(900, 30)} you 1d10t",
    901: f"Subscribe now!\n{ESSAY}",
    902: f"Subscribe now!\n{ESSAY}",
    903: ESSAY.replace(" ", "\n", 100),
    904: f"{generate_text(904, 30)} {ITEM}",
    905: f"SUBSCRIBE NOW\n{generate_text(905, 30)}",
    906: None,
    907: "",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = {
        i: generate_text(i, 30) + " idiot" * (i % 4 == 0) for i in range(200)
    } | EDGE_CASE_TEXTS
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            [
                (i, text, "en", None, text and len(text) or None)
                for i, text in texts.items()
            ],
        ),
        "labels": (
            "doc_id long, toxic int",
            [(i, int(i % 4 == 0)) for i in range(150)],
        ),
        "benchmark": ("item_id long, text string", [(0, ITEM)]),
    }
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    for name, (schema, records) in tables.items():
        make_df(spark, schema, records).write.parquet(get_table_path(corpus_dir, name))
    return corpus_dir


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, data_dir):
    docs_df = read_with_inferred_schema(spark, data_dir, "documents")
    docs_df = docs_df.union(docs_df.filter("doc_id = 905"))
    docs_df = docs_df.withColumns(
        dict.fromkeys(["lines_removed", "row", "leaks"], lit("x"))
    )
    dropped_ids_by_stage = [[*range(0, 200, 4), 900], [902], [903, 905], [904]]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        filtered_df = stage(spark, docs_df, data_dir).checkpoint()
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted(column(filtered_df, "doc_id") + dropped_ids) == column(
            docs_df, "doc_id"
        )
        docs_df = filtered_df
    shortened_rows = rows(
        docs_df.filter("doc_id = 905"), "text", "n_chars", "lines_removed"
    )
    assert shortened_rows == [
        (generate_text(905, 30), len(generate_text(905, 30)), "x")
    ]


def test_drops_near_duplicate_with_small_edits_in_every_line(spark, data_dir):
    lines = [generate_text(("line", i), 12 + i) for i in range(12)]
    edited_lines = [replace_words(line, i, 1 + i % 2) for i, line in enumerate(lines)]
    docs_df = make_documents_df(
        spark, map("\n".join, (lines, edited_lines))
    ).withColumn("n_chars", length("text").cast("long"))
    for stage in (
        corpus_pipeline.without_repeated_lines,
        corpus_pipeline.without_near_duplicates,
    ):
        docs_df = stage(spark, docs_df, data_dir)
    assert rows(docs_df, "doc_id", "text") == [(0, "\n".join(lines))]


def test_pipeline_packs_exactly_the_clean_documents(spark, data_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "packed"))
    assert column(packed_df, "doc_id") == [i for i in range(200) if i % 4] + [
        901,
        905,
        906,
        907,
    ]


def test_every_stage_handles_empty_input(spark, data_dir):
    empty_df = read_with_inferred_schema(spark, data_dir, "documents").limit(0)
    assert all(
        stage(spark, empty_df, data_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
