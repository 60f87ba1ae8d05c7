"""End-to-end pipeline tests on a synthetic corpus with injected cases for each stage."""

from random import Random

import pytest
from pyspark.sql.functions import col, concat, create_map, lit

from aftercast.llm.byte_bpe import Vocabulary, decode
from aftercast.llm.queries import BYTE_VOCABULARY
from aftercast.llm.tables import SCHEMAS, get_tokenizer_path
from aftercast.sources.scratch import materialise
from corpus_pipeline import STAGES, run
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_documents_df, generate_prose, table


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return the data directory, the document rows and the IDs that each filtering stage must remove."""
    rng = Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_item = generate_prose(rng, 30)
    clean_texts = [generate_prose(rng, 200) for _ in range(100)]
    low_quality_texts = [
        generate_prose(rng, 100).replace(" ", "$$$ ") for _ in range(20)
    ]
    toxic_texts = [f"{generate_prose(rng, 200)} nincompoop" for _ in range(20)]
    injected_texts = [
        clean_texts[0],
        f"{clean_texts[1]} and more",
        f"{generate_prose(rng, 90)} {benchmark_item}",
        None,
        "",
        generate_prose(rng, 3000),
    ]
    rows = [
        *enumerate(clean_texts + low_quality_texts + toxic_texts + injected_texts),
        (2, clean_texts[2]),
        (None, generate_prose(rng, 200)),
    ]
    labels = [
        (doc_id, int(not 100 <= doc_id < 120), int(doc_id >= 120))
        for doc_id in range(140)
        if doc_id % 5
    ]
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [*labels, (143, 1, 0), (144, 1, 0)], SCHEMAS["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, [(0, benchmark_item)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir), rows, [set(range(100, 140)), {0, 143}, {141}, {142}]


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, corpus):
    data_dir, rows, removed_ids = corpus
    docs_df = make_documents_df(spark, rows)
    for (name, stage), expected in zip(STAGES, removed_ids):
        filtered_df = materialise(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert {
            doc_id
            for (doc_id,) in set(collect_sorted_rows(docs_df, "doc_id"))
            - set(collect_sorted_rows(filtered_df, "doc_id"))
        } == expected, name
        docs_df = filtered_df


def test_run_encodes_each_retained_document_once(spark, corpus):
    data_dir, rows, removed_ids = corpus
    decoded_df = decode(
        run(spark, data_dir), Vocabulary.read(get_tokenizer_path(BYTE_VOCABULARY))
    )
    expected = {
        (doc_id, (text or "").encode())
        for doc_id, text in rows
        if doc_id not in set().union(*removed_ids)
    }
    assert_same_rows(decoded_df.select("doc_id", "decoded"), expected)


@pytest.mark.parametrize("stage", dict(STAGES))
def test_empty_input_returns_empty_result(spark, corpus, stage):
    assert (
        dict(STAGES)[stage](spark, make_documents_df(spark, []), corpus[0]).collect()
        == []
    )


@pytest.mark.parametrize("stage", dict(STAGES))
def test_stage_accepts_invalid_utf8_and_unusual_columns(spark, corpus, stage):
    data_dir, rows, _ = corpus
    invalid_utf8 = concat(col("text").cast("binary"), lit(b" \xc3")).cast("string")
    columns = {
        "text": invalid_utf8,
        "a.b": create_map(lit(1), lit(2)),
        "doc_id": col("doc_id").cast("int"),
    }
    assert (
        dict(STAGES)[stage](
            spark, make_documents_df(spark, rows[:3]).withColumns(columns), data_dir
        ).count()
        == 3
    )
