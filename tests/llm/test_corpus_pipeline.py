import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from riskloom.llm.bpe import decode_ids
from riskloom.llm.queries import corpus_tokenizer
from riskloom.llm.staging import materialize
from riskloom.operators.small_tables import local_table
from tests.llm.corpora import (
    collect_by_id,
    random_text_from_syllables,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha",
    "fr": "eau oi é que le ou ai ment è ch",
}


def text(seed: int, lang: str = "en", count: int = 120) -> str:
    return random_text_from_syllables(SYLLABLES[lang], count, seed)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    clean_rows = [
        (doc_id, text(doc_id, lang), lang)
        for doc_id, lang in enumerate(["en", "fr"] * 15)
    ]
    footer = f"{text(101, count=9)}\n{text(102, count=9)}"
    benchmark_text = text(103, count=15)
    edge_cases = [
        (40, None, "en"),
        (41, "1234 ...", "en"),
        (42, f"{text(42)}\n{footer}", "en"),
        (43, f"{text(43)}\n{footer}", "en"),
        (44, footer, "en"),
        (45, text(0), "en"),
        (46, f"{text(2)} end", "en"),
        (47, f"{text(47)} {benchmark_text.upper()}", "en"),
        (48, text(48, "fr", count=100_000), None),
        (49, "", None),
        (None, text(50), "en"),
        (51, text(4).replace(" ", "\n", 1), "en"),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, body, lang, None, len(body or ""))
        for doc_id, body, lang in [*clean_rows, *edge_cases, clean_rows[5]]
    ]
    docs_df = with_conflicting_columns(
        local_table(spark, rows, DOCUMENTS_SCHEMA), "lang_score", "n_lines", "document"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    local_table(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    docs_df = original_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41, 49}, {44, 45}, {46, 51}, {47}]
    ):
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert result_df.dtypes == original_df.dtypes and preserves_conflicting_columns(
            result_df.collect()
        )
        assert {
            row[0]
            for row in docs_df.select("doc_id")
            .exceptAll(result_df.select("doc_id"))
            .collect()
        } == dropped_ids
        docs_df = result_df

    encoded_df = corpus_pipeline.tokenize(spark, docs_df, corpus_dir)
    rows = collect_by_id(
        decode_ids(encoded_df, corpus_tokenizer(), target="decoded").distinct()
    )
    assert (rows[43].text, rows[48].lang) == (text(43), "fr")
    for row in rows.values():
        assert (row.decoded, row.n_chars, row.n_tokens) == (
            row.text,
            len(row.text),
            len(row.ids),
        )


def test_line_dedup_removes_repeated_single_line_footer(spark, corpus_dir):
    bodies = ["one\nfooter", "two\nfooter", "footer"]
    docs_df = local_table(
        spark,
        [(doc_id, body, "en", None, len(body)) for doc_id, body in enumerate(bodies)],
        DOCUMENTS_SCHEMA,
    )
    deduplicated_df = dict(corpus_pipeline.STAGES)["line_dedup"](
        spark, docs_df, corpus_dir
    )
    assert sorted(deduplicated_df.select("doc_id", "text", "n_chars").collect()) == [
        (0, "one\nfooter", 10),
        (1, "two", 3),
    ]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stage_in_isolation_preserves_null_empty_and_duplicate_rows(
    spark, corpus_dir, name
):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    edge_case_df = docs_df.filter("doc_id IS NULL OR doc_id IN (5, 40, 49)")
    rows = dict(corpus_pipeline.STAGES)[name](spark, edge_case_df, corpus_dir).collect()
    assert sorted((row[: len(docs_df.columns)] for row in rows), key=repr) == sorted(
        map(tuple, edge_case_df.collect()), key=repr
    )


def test_language_filter_keeps_texts_with_letters_when_all_labels_are_null(
    spark, corpus_dir
):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumn(
        "lang", lit(None).cast("string")
    )
    assert (
        corpus_pipeline.keep_identified_languages(spark, docs_df, corpus_dir).count()
        == docs_df.count() - 3
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    local_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    local_table(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and result_df.columns[-2:] == ["ids", "n_tokens"]
