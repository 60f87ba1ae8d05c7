"""Test the banded Jaccard similarity join against a brute-force pairwise comparison."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, format_string, when

from aftercast.llm import near_duplicates
from aftercast.llm.near_duplicates import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from aftercast.llm.queries import near_duplicate_links
from aftercast.llm.tables import read_text_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_prose,
    with_edge_case_rows,
    split_words,
)


def build_ngram_set(text):
    words = split_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else {text or ""}
    )


def brute_force_near_duplicates(rows):
    ngram_sets = [build_ngram_set(text) for _, text in rows]
    link_counts = [0] * len(rows)
    clusters = [{index} for index in range(len(rows))]
    for i, left in enumerate(ngram_sets):
        for j, right in enumerate(ngram_sets[:i]):
            intersection_size = len(left & right)
            if 5 * intersection_size >= 4 * (
                len(left) + len(right) - intersection_size
            ):
                link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
                if clusters[i] is not clusters[j]:
                    merged = clusters[i] | clusters[j]
                    for member in merged:
                        clusters[member] = merged
    cluster_doc_ids = [[rows[member][0] for member in members] for members in clusters]
    return [
        (row[0], None if None in doc_ids else min(doc_ids), len(doc_ids), n_links)
        for row, doc_ids, n_links in zip(rows, cluster_doc_ids, link_counts)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_banding_maximizes_rows_per_band_for_target_recall():
    assert JaccardJoinConfig().banding() == (38, 6)
    assert JaccardJoinConfig(recall=0.9999).banding() == (31, 6)
    assert JaccardJoinConfig(threshold=1.0).banding() == (1, 256)
    with pytest.raises(ValueError):
        JaccardJoinConfig(threshold=0.01, most_hashes=16).banding()


def test_chains_dense_clusters_and_edge_cases_match_brute_force_across_tiles(spark):
    rng = Random(1)
    chain = [generate_prose(rng, 200)]
    base_text = generate_prose(rng, 150)
    passage = generate_prose(rng, 80)
    long_text = generate_prose(rng, 90_000)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = [
        *chain,
        *(apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(150)),
        *(f"{passage} {generate_prose(rng, rng.randint(1, 40))}" for _ in range(80)),
        *(generate_prose(rng, rng.randint(1, 60)) for _ in range(80)),
        *(long_text, apply_random_edits(rng, long_text, 500), base_text.upper()),
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)
    clusters_df = find_near_duplicates(
        make_documents_df(spark, rows), JaccardJoinConfig(block_ngrams=3000)
    )
    assert_same_rows(clusters_df, brute_force_near_duplicates(rows))


def test_handles_skewed_cluster_of_template_variants(spark, monkeypatch):
    """The 200 million links among 20,000 variants must be counted without enumerating every pair."""
    original_tiles = near_duplicates._tiles
    captured_dfs = []
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: captured_dfs.append(original_tiles(*args)) or captured_dfs[0],
    )
    template = format_string(
        generate_prose(Random(2), 60) + " order %d " + generate_prose(Random(3), 60),
        "id",
    )
    text = when(col("id") % 3 == 0, template).otherwise(
        format_string("nothing but number %d", "id")
    )
    clusters_df = find_near_duplicates(
        spark.range(60_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    summary_df = clusters_df.groupBy("class_size", "n_links").agg(
        F.count("*"), count_distinct("class_id")
    )
    assert_same_rows(summary_df, [(20_000, 19_999, 20_000, 1), (1, 0, 40_000, 40_000)])
    assert captured_dfs[0].count() < 20_000


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    nine_words, eight_words, seven_words = (
        " ".join("abcdefghi"[:count]) for count in (9, 8, 7)
    )
    docs_df = make_documents_df(
        spark,
        [
            (2, nine_words),
            (1, eight_words),
            (1, eight_words),
            (3, seven_words),
            (None, "x"),
            (4, "X!"),
            (5, None),
            (6, ""),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == collect_sorted_rows(
        [(1, eight_words), (3, seven_words), (None, "x"), (5, None)]
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_text_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert_same_rows(
        near_duplicate_links(spark, sample_dir), brute_force_near_duplicates(rows)
    )
