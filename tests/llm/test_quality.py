"""Test the ordinal quality model's gradients against finite differences and its accuracy on held-out documents."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from aftercast.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    grade_documents,
    likelihood_gradients,
)
from aftercast.llm.queries import quality_grades
from aftercast.llm.tables import SCHEMAS, read_text_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_prose,
    table,
    with_edge_case_rows,
)

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_graded_text(rng, grade):
    """Generate synthetic text for a grade: repeated uppercase (0), with an ad (1), plain (2) or with a citation (3)."""
    text = generate_prose(rng, rng.randint(20, 300))
    return [
        (text[:40].upper() + "!! ") * 9,
        f"{text} buy now",
        text,
        f"as cited {text}",
    ][grade]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    docs_df = make_documents_df(
        spark,
        with_edge_case_rows(
            [generate_graded_text(rng, doc_id % 4) for doc_id in range(800)]
        ),
    )
    ratings = [(doc_id, doc_id % 4) for doc_id in range(800)] + [
        (None, 1),
        (2, None),
        (3, 9),
        (4, 3),
        (10**6, 0),
    ]
    return fit_quality_model(
        docs_df, table(spark, ratings * 2, RATINGS_SCHEMA), n_grades=4, sample_rows=600
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    params = rng.normal(size=23)
    grades = rng.integers(0, 4, 20)

    def loss(x):
        thresholds = np.array([-np.inf, *np.cumsum([x[20], *np.exp(x[21:])]), np.inf])
        return -np.log(
            1 / (1 + np.exp(thresholds[grades] - x[:20]))
            - 1 / (1 + np.exp(thresholds[grades + 1] - x[:20]))
        ).mean()

    numerical_gradients = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(23)
    ]
    assert np.concatenate(
        likelihood_gradients(params[:20], grades, params[20:])
    ) == pytest.approx(numerical_gradients, abs=1e-6)


def test_predicts_grades_of_held_out_documents(spark, model):
    rng = Random(2)
    docs_df = make_documents_df(
        spark,
        [(doc_id, generate_graded_text(rng, doc_id % 4)) for doc_id in range(400)],
    )
    graded_df = grade_documents(docs_df, model, least_grade=2)
    rows = collect_sorted_rows(graded_df, "doc_id", "expected_grade", "kept")
    assert np.all(np.diff(model.thresholds) > 0)
    assert (
        np.mean(
            [
                round(grade) == doc_id % 4 and kept == (doc_id % 4 >= 2)
                for doc_id, grade, kept in rows
            ]
        )
        > 0.98
    )
    assert "Exchange" not in get_physical_plan(graded_df)


def test_grades_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long_text = generate_prose(Random(3), 200_000)
    docs_df = make_documents_df(
        spark, with_edge_case_rows(["plain", "text", long_text, f"{long_text} buy now"])
    )
    graded_df = grade_documents(docs_df, model, least_grade=2)
    scores = dict(collect_sorted_rows(graded_df, "doc_id", "score"))
    assert (
        graded_df.filter(col("tail_probability").between(0, 1)).count()
        == docs_df.count()
    )
    assert scores[3] < scores[2] - 1 and scores[4] == scores[5] == 0
    filtered_df = drop_low_quality(docs_df, model, least_grade=2)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        graded_df.filter("kept").select("doc_id", "text"),
    )


def test_keeps_all_rows_without_ratings_and_handles_empty_input(spark, model):
    docs_df = make_documents_df(spark, [(1, "JUNK!! JUNK!!"), (2, None)])
    assert (
        drop_low_quality(
            docs_df, fit_quality_model(docs_df, table(spark, [], RATINGS_SCHEMA), 3), 2
        ).count()
        == 2
    )
    assert (
        drop_low_quality(
            docs_df,
            fit_quality_model(docs_df, table(spark, [(2, 2)], RATINGS_SCHEMA), 3),
            2,
        ).count()
        == 2
    )
    assert drop_low_quality(make_documents_df(spark, []), model, 2).collect() == []


def test_rejects_mild_toxicity_when_training_data_includes_severe_toxicity(
    spark, tmp_path
):
    rng = Random(4)
    # The insults are synthetic words.
    insults = [f"{consonant}{vowel}rph" for consonant in "fgjqw" for vowel in "aeiou"]
    rows, labels = [], []
    for doc_id in range(1600):
        low_quality, toxic = doc_id % 8 == 0, doc_id % 8 in (1, 2)
        toxic_words = (
            rng.choices(insults, k=2 if doc_id % 8 == 1 else 30) if toxic else []
        )
        text = " ".join([generate_prose(rng, rng.randint(40, 200)), *toxic_words])
        rows.append((doc_id, text.replace(" ", "$$ ") if low_quality else text))
        labels.append((doc_id, int(not low_quality), int(toxic)))
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, labels[:1200], SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    kept_by_id = dict(
        collect_sorted_rows(quality_grades(spark, str(tmp_path)), "doc_id", "kept")
    )
    assert (
        np.mean(
            [
                kept_by_id[doc_id] == (quality and not toxic)
                for doc_id, quality, toxic in labels[1200:]
            ]
        )
        > 0.995
    )


def test_sample_data_predictions_match_held_out_labels(spark, sample_dir):
    labels_df = (
        read_text_table(spark, sample_dir, "labels")
        .orderBy(xxhash64("doc_id"))
        .offset(280)
    )
    graded_df = quality_grades(spark, sample_dir, sample_rows=280).join(
        labels_df, "doc_id"
    )
    rows = collect_sorted_rows(graded_df, "quality", "toxic", "kept")
    assert len(rows) > 100
    assert (
        np.mean([kept for quality, toxic, kept in rows if quality and not toxic]) > 0.98
    )
    assert (
        np.mean([kept for quality, toxic, kept in rows if toxic or not quality]) < 0.15
    )
