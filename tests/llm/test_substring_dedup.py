"""Test suffix arrays against naive sorting, and substring deduplication against brute-force window counts."""

from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from aftercast.llm.queries import repeated_string_removal
from aftercast.llm.substring_dedup import SubstringDedupConfig, remove_repeated_strings
from aftercast.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from aftercast.llm.tables import read_text_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_documents_df, generate_prose, with_edge_case_rows


def brute_force_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [
            hash(text[offset : offset + length])
            for offset in range(len(text) - length + 1)
        ]
        for text in texts
    ]
    counts = Counter(window for doc_hashes in window_hashes for window in doc_hashes)
    result = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        spans = []
        for offset in (
            offset for offset, window in enumerate(doc_hashes) if counts[window] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and offset <= spans[-1][1] else offset,
                    offset + length,
                )
            )
        boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
        result.append(
            (
                doc_id,
                len(text),
                spans,
                b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                ),
            )
        )
    return result


@pytest.mark.parametrize(
    "alphabet", [b"\0", b"\0\1", b"ab\xff", bytes(range(256))], ids=len
)
def test_suffix_and_lcp_arrays_match_naive_sort(alphabet):
    rng = Random(1)
    for size in [1, 2, 7, 8, 9, 16, 17, 100, 700] * 5:
        text = bytes(rng.choices(alphabet, k=size)) * rng.randint(1, 3)
        data, expected = np.frombuffer(text, np.uint8), sorted(
            range(len(text)), key=lambda offset: text[offset:]
        )
        suffix_array = build_suffix_array(data)
        assert suffix_array.tolist() == expected
        expected_lcp = [
            len(commonprefix([text[a:], text[b:]]))
            for a, b in zip(expected, expected[1:])
        ]
        assert build_lcp_array(data, suffix_array).tolist() == [0, *expected_lcp]


def test_merge_runs_finds_duplicate_windows_across_runs():
    text = bytes(Random(2).choices(b"\0 \xfe", k=600))
    runs = [
        {text[offset : offset + 6]: offset for offset in range(start, start + 80)}
        for start in range(0, 560, 80)
    ]
    counts = Counter(window for run in runs for window in run)
    sorted_runs = [np.array([run[window] for window in sorted(run)]) for run in runs]
    merged, duplicate_offsets = merge_runs(
        np.frombuffer(text, np.uint8), sorted_runs, 6
    )
    assert [text[offset : offset + 6] for offset in merged] == sorted(counts)
    assert set(duplicate_offsets) == {
        offset for run in runs for window, offset in run.items() if counts[window] > 1
    }


@pytest.mark.parametrize("length", [1, 12])
def test_removes_repeats_across_small_chunks_shards_and_merges(
    spark, monkeypatch, length
):
    monkeypatch.setattr("aftercast.llm.texts.BATCH_BYTES", 300)
    rng = Random(3)
    passage = generate_prose(rng, 12)
    texts = [
        *(
            "".join(rng.choices("abé", [8, 4, 1], k=rng.randint(0, 150)))
            for _ in range(40)
        ),
        *(
            f"{generate_prose(rng, 5)} {passage} {generate_prose(rng, 5)}"
            for _ in range(60)
        ),
        *(
            "<" + "z" * 13 + ">",
            "<" + "y" * 12 + ">",
            "qrs" * 5,
            generate_prose(rng, 600),
        ),
    ]
    rows = with_edge_case_rows(texts)
    config = SubstringDedupConfig(
        length, piece_bytes=50, shard_bytes=400, merge_windows=100
    )
    assert_same_rows(
        remove_repeated_strings(make_documents_df(spark, rows), config),
        brute_force_substring_dedup(rows, length),
    )


def test_handles_long_texts_boundary_lengths_and_many_duplicates(spark):
    rng = Random(4)
    long_text = generate_prose(rng, 40_000)
    at_threshold = rng.randbytes(200).hex()
    below_threshold = rng.randbytes(200).hex()[1:]
    texts = [
        f"a{at_threshold}b",
        f"c{at_threshold}d",
        f"e{below_threshold}f",
        f"g{below_threshold}h",
        long_text,
        f"x{long_text[50_000:80_000]}y",
        "=" * 200_000,
    ]
    rows = with_edge_case_rows(
        [
            *[generate_prose(rng, 90)] * 100,
            *texts,
            at_threshold[:200],
            at_threshold[200:],
        ]
    )
    assert_same_rows(
        remove_repeated_strings(make_documents_df(spark, rows)),
        brute_force_substring_dedup(rows, 400),
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_strings(make_documents_df(spark, [])).collect() == []


def test_sample_data_report_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_text_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in brute_force_substring_dedup(rows, 400)
    ]
    assert_same_rows(repeated_string_removal(spark, sample_dir), expected)
