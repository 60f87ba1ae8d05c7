"""Test randomised SVD against exact SVD, and contamination detection against injected items and brute-force search."""

from functools import cache
from random import Random

import numpy as np
import pytest

from aftercast.llm.decontamination import (
    DecontaminationConfig,
    local_alignment_scores,
    build_benchmark_passages,
    common_subsequence_weights,
    drop_contaminated,
    find_contamination,
)
from aftercast.llm.latent import (
    randomised_svd,
    normalize_rows,
    compute_term_weights,
    to_word_matrix,
)
from aftercast.llm.postings import InvertedIndex
from aftercast.llm.queries import benchmark_leaks
from aftercast.llm.tables import read_text_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_prose,
    table,
    with_colliding_columns,
    with_edge_case_rows,
    split_words,
)

ITEMS_SCHEMA = "item_id long, text string, answer string"


def perturb_text(rng, text):
    """Replace every third word and insert a few random words."""
    words = [
        generate_prose(rng, 1) if i % 3 == 1 else word
        for i, word in enumerate(text.split())
    ]
    return " ".join(
        f"{word} {generate_prose(rng, 1)}" if rng.random() < 0.1 else word
        for word in words
    )


def surround_with_prose(rng, text):
    return f"{generate_prose(rng, rng.randint(30, 80))} {text} {generate_prose(rng, rng.randint(30, 80))}"


def test_common_subsequence_weights_match_recursive_reference():
    gains = np.random.default_rng(1).integers(-6, 4, (30, 7, 9)).clip(0).astype(float)

    @cache
    def max_weight(pair, i, j):
        if min(i, j) < 0:
            return 0
        return max(
            max_weight(pair, i - 1, j),
            max_weight(pair, i, j - 1),
            max_weight(pair, i - 1, j - 1) + gains[pair, i, j],
        )

    assert common_subsequence_weights(gains).tolist() == [
        max_weight(pair, 6, 8) for pair in range(30)
    ]


def test_local_alignment_scores_match_recursive_reference():
    gains = np.random.default_rng(2).integers(-6, 6, (30, 7, 9)).astype(float)

    @cache
    def score_ending_at(pair, i, j):
        if min(i, j) < 0:
            return 0
        gap_score = (
            max(score_ending_at(pair, i - 1, j), score_ending_at(pair, i, j - 1)) - 2
        )
        return max(
            0, gap_score, score_ending_at(pair, i - 1, j - 1) + gains[pair, i, j]
        )

    expected = [
        max(score_ending_at(pair, i, j) for i, j in np.ndindex(7, 9))
        for pair in range(30)
    ]
    assert local_alignment_scores(gains, 2).tolist() == expected


def test_inverted_index_returns_all_pairs_meeting_overlap_threshold():
    rng = np.random.default_rng(3)
    passages = rng.integers(0, 100, (300, 8))
    regions = rng.integers(0, 100, (2000, 20))
    weights = rng.dirichlet(np.ones(8), 300)
    candidates = {
        pair
        for pairs in InvertedIndex(passages, weights, 100, 0.4).candidates(regions)
        for pair in zip(*pairs)
    }
    overlap = np.array(
        [(weights * np.isin(passages, region)).sum(axis=1) for region in regions]
    )
    assert (
        set(zip(*np.nonzero(overlap >= 0.4))) <= candidates
        and len(candidates) < overlap.size / 2
    )


def test_randomised_svd_finds_leading_singular_vectors(spark):
    rng = Random(1)
    topics = [generate_prose(rng, 20).split() for _ in range(5)]
    items = [
        (item_id, " ".join(rng.choices(topics[item_id % 5], k=40)), None)
        for item_id in range(300)
    ]
    passages_df = build_benchmark_passages(
        table(spark, items, ITEMS_SCHEMA)
    ).repartition(5)
    terms = compute_term_weights(
        passages_df,
        make_documents_df(
            spark, [(doc_id, generate_prose(rng, 50)) for doc_id in range(50)]
        ),
    )
    term_ids = terms.of(to_word_matrix(passages_df.toArrow()["words"].combine_chunks()))
    exact_svd = np.linalg.svd(
        normalize_rows(
            np.array([np.bincount(row, minlength=len(terms.idf)) for row in term_ids])
            * terms.idf
        )
    )
    values, vectors = randomised_svd(passages_df, terms, rank=5)
    assert values == pytest.approx(exact_svd.S[:5], rel=0.02)
    assert np.linalg.norm(exact_svd.Vh[:5] @ vectors, axis=1) == pytest.approx(
        1, abs=0.02
    )


def test_detects_copies_and_paraphrases_with_more_items_than_dimensions(spark):
    rng = Random(2)
    items = [
        (item_id, generate_prose(rng, rng.randint(15, 80)), f"answer {item_id}")
        for item_id in range(600)
    ]

    def pad_with_prose(text):
        return f"{generate_prose(rng, rng.randint(0, 200))} {text} {generate_prose(rng, rng.randint(0, 200))}"

    copies = [pad_with_prose(text.upper()) for _, text, _ in items[:200]]
    paraphrases = [
        pad_with_prose(f"{perturb_text(rng, text)} so {answer}")
        for _, text, answer in items[200:400]
    ]
    clean_texts = [
        pad_with_prose(f"{' '.join(text.split()[::-1])} {answer}")
        for _, text, answer in items[400:]
    ]
    result_df = find_contamination(
        make_documents_df(spark, enumerate(copies + paraphrases + clean_texts)),
        table(spark, items, ITEMS_SCHEMA),
    )
    leaks = dict(
        collect_sorted_rows(result_df.filter("contaminated"), "doc_id", "item_id")
    )
    assert all(doc_id == item_id < 400 for doc_id, item_id in leaks.items())
    assert sum(doc_id < 200 for doc_id in leaks) >= 198
    assert sum(doc_id >= 200 for doc_id in leaks) >= 180


def test_short_item_detection_matches_brute_force_on_large_benchmark(spark):
    # Items and documents are synthetic.
    rng, lengths = Random(4), (5, 8, 12, 15, 20)
    items = [
        (item_id, generate_prose(rng, lengths[item_id % 5]), None)
        for item_id in range(10_000)
    ]
    texts = [surround_with_prose(rng, text) for _, text, _ in items[:500]] + [
        generate_prose(rng, 120) for _ in range(500)
    ]
    tokenized_items = {tuple(split_words(text)) for _, text, _ in items}

    def contains_item(words):
        return any(
            tuple(words[start : start + length]) in tokenized_items
            for start in range(len(words))
            for length in lengths
        )

    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)), table(spark, items, ITEMS_SCHEMA)
    )
    expected = [
        (doc_id, contains_item(split_words(text))) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)


def test_detects_paraphrased_and_truncated_items_without_answers(spark):
    # Items and documents are synthetic.
    rng = Random(5)
    items = [
        generate_prose(rng, rng.randint(48 if 50 <= item_id < 100 else 20, 60))
        for item_id in range(150)
    ]
    texts = [perturb_text(rng, text) for text in items[:50]] + [
        " ".join(text.split()[:30]) for text in items[50:100]
    ]
    texts += [" ".join(text.split()[::-1]) for text in items[100:]]
    docs_df = make_documents_df(
        spark, enumerate(surround_with_prose(rng, text) for text in texts)
    )
    result_df = find_contamination(
        docs_df,
        table(spark, [(*item, None) for item in enumerate(items)], ITEMS_SCHEMA),
    )
    assert dict(
        collect_sorted_rows(result_df.filter("contaminated"), "doc_id", "item_id")
    ) == {doc_id: doc_id for doc_id in range(100)}


def test_detects_short_or_unsegmented_items_by_character_matching(spark):
    # Items and documents are synthetic.
    items = [
        "小明有三个苹果，又买了五个，一共有几个？",
        "日本で一番高い山は何ですか",
        "Define Donaudampfschifffahrt briefly",
    ]
    items += [
        "甲有两本书，乙有三本，丙有四本，丁有五本，共有几本书",
        "Why not?",
        "你好",
    ]
    texts = [f"请看题目{text.upper().rstrip('？')}答案是八" for text in items]
    texts += [
        "小明有三个苹果，又买了",
        "五个，一共有几个？",
        "小明有三个苹果，又买了六个，一共有几个？",
        "Why not?",
        None,
    ]
    benchmark_df = table(
        spark,
        [(*item, "九" if item[0] else "八") for item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    contaminated_df = find_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    ).filter("contaminated")
    assert_same_rows(
        contaminated_df.select("doc_id", "item_id", "answer_found"),
        [(doc_id, doc_id, doc_id == 0) for doc_id in range(4)],
    )


@pytest.mark.parametrize("index_words", [2**20, 100])
def test_handles_edge_case_rows_long_texts_and_answer_matching(spark, index_words):
    rng = Random(3)
    question = generate_prose(rng, 45)
    passage = generate_prose(rng, 40)
    items = [
        (7, question, "forty two"),
        (8, question, "forty two"),
        (None, passage, None),
    ]
    items += [(1, None, ""), (2, "word", "")]
    texts = [
        f"{generate_prose(rng, 150_000)} {question}",
        "clean",
        f"{perturb_text(rng, question)} Forty-two!",
    ]
    rows = with_edge_case_rows(
        [*texts, f"{perturb_text(rng, question)} forty one", passage]
    )
    docs_df = make_documents_df(spark, rows)
    benchmark_df = with_colliding_columns(table(spark, items * 2, ITEMS_SCHEMA))
    config = DecontaminationConfig(index_words=index_words)
    contaminated_df = (
        find_contamination(docs_df, benchmark_df, config)
        .filter("contaminated")
        .select("doc_id", "item_id")
    )
    assert_same_rows(contaminated_df, [(0, 7), (0, 7), (2, 7), (4, None), (None, None)])
    clean_df = drop_contaminated(docs_df, benchmark_df, config)
    assert clean_df.dtypes == docs_df.dtypes and clean_df.count() == len(rows) - 5


def test_handles_empty_tables(spark):
    benchmark_df = table(
        spark, [(1, "one two three four five six")], "item_id int, text string"
    )
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_df).collect() == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "text")]), benchmark_df.limit(0)
        ).count()
        == 1
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    def read_normalized_texts(table_name, id_col):
        rows = collect_sorted_rows(
            read_text_table(spark, sample_dir, table_name), id_col, "text"
        )
        return {row_id: f" {' '.join(split_words(text))} " for row_id, text in rows}

    items = read_normalized_texts("benchmark", "item_id").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents", "doc_id").items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"), expected
    )
