"""Test block-based exact deduplication against a SQL GROUP BY on the full text."""

import re
from random import Random

from aftercast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from aftercast.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.comparing import (
    assert_same_rows,
    run_duckdb_sql,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import make_documents_df, generate_prose, with_edge_case_rows


def assert_grouped_by_text(spark, tmp_path, rows, block_bytes):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = run_duckdb_sql(EXACT_DUPLICATE_GROUPS_SQL, str(tmp_path))
    assert_same_rows(
        find_exact_duplicates(make_documents_df(spark, rows), block_bytes), expected
    )


def test_distinguishes_texts_with_few_distinct_blocks_at_every_level(spark, tmp_path):
    rng = Random(1)
    texts = [
        "".join(rng.choices("ab", [9, 1], k=rng.randint(0, 19))) for _ in range(600)
    ]
    assert_grouped_by_text(
        spark,
        tmp_path,
        with_edge_case_rows(texts + ["a\x00", "a\x00\x00", "é" * 9]),
        block_bytes=3,
    )


def test_handles_long_texts_and_skewed_duplicate_group(spark, tmp_path):
    rng = Random(2)
    long_text = generate_prose(rng, 150_000)
    texts = [
        long_text,
        long_text + " ",
        long_text[:-1] + "#",
        *[generate_prose(rng, 400)] * 300,
        *(generate_prose(rng, 9) for _ in range(600)),
    ]
    assert_grouped_by_text(
        spark, tmp_path, with_edge_case_rows([*texts, long_text]), block_bytes=1024
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (2, "a"),
            (2, "b"),
            (None, "c"),
            (None, "a"),
            (3, None),
            (4, ""),
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == collect_sorted_rows(
        [(2, "a"), (2, "b"), (None, "c"), (4, "")]
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_data_matches_reference_sql_without_python_udfs(spark, sample_dir):
    groups_df = exact_duplicate_groups(spark, sample_dir)
    assert_same_rows(groups_df, run_duckdb_sql(EXACT_DUPLICATE_GROUPS_SQL, sample_dir))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(groups_df))
