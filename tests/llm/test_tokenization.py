"""Test byte-pair encoding against tiktoken and token counts against SentencePiece."""

from hashlib import sha256
from random import Random

import pytest
import regex
import tiktoken
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from aftercast.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    encode_and_decode,
)
from aftercast.llm.merging import merge_pairs
from aftercast.llm.queries import (
    BYTE_VOCABULARY,
    PIECE_MODEL,
    byte_pair_round_trip,
    document_token_counts,
)
from aftercast.llm.tables import read_text_table, get_tokenizer_path
from aftercast.llm.token_counts import count_tokens
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_prose,
    table,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(get_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("ab cé  \n'sŝ1.日🙂\t \U000e0041▁", k=300))
        for _ in range(40)
    ]
    long_words = [
        "a" * 200_000,
        " " * 5000 + "x",
        "ab" * 400,
        "".join(rng.choices("etaoinsh", k=30_000)),
    ]
    return with_edge_case_rows(
        [*random_texts, *long_words, generate_prose(rng, 400_000), "the the the"]
    )


def build_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def test_heap_based_merging_matches_naive_rescan():
    rng = Random(2)
    for _ in range(300):
        ranks = {
            "".join(rng.choices("ab", k=rng.randint(2, 5))): rng.randint(0, 6)
            for _ in range(14)
        }
        word = "".join(rng.choices("ab", k=rng.randint(0, 25)))
        symbols = list(word)
        while pairs := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
            if a + b in ranks
        ]:
            i = min(pairs)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        n_merges, ends = merge_pairs(word, ranks)
        assert [
            word[start:end] for start, end in enumerate(ends) if end > start
        ] == symbols
        assert len(word) - n_merges == len(symbols)


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, rows):
    reference_encode = build_reference_encoder(vocabulary)
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    docs_df = make_documents_df(spark, rows)
    assert_same_rows(encode_and_decode(docs_df, vocabulary), expected)
    assert_same_rows(
        decode(encode(docs_df, vocabulary), vocabulary).select(
            "doc_id", "ids", "decoded"
        ),
        expected,
    )


def test_pretokenization_matches_tiktoken_when_unicode_categories_differ(
    spark, vocabulary
):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([value]): value for value in range(256)}
    alnum_encoding = tiktoken.Encoding(
        "sieve",
        pat_str=r"[\p{L}\p{N}]",
        mergeable_ranks=single_bytes,
        special_tokens={},
    )
    tiktoken_alnum_chars = set(
        bytes(alnum_encoding.encode_ordinary(all_chars)).decode()
    )
    mismatched_chars = tiktoken_alnum_chars ^ set(
        regex.findall(r"[\p{L}\p{N}]", all_chars)
    )
    boundary_chars = sorted(
        {
            chr(ord(char) + offset)
            for char in {"é", *mismatched_chars}
            for offset in (-1, 0, 1)
        }
    )
    rows = list(enumerate(f"the{char}'s 1{char}'ll" for char in boundary_chars))
    reference_encode = build_reference_encoder(vocabulary)
    encoded_df = encode(
        table(spark, rows, "doc_id long, text string"), vocabulary
    ).select("doc_id", "ids")
    assert_same_rows(
        encoded_df, [(doc_id, reference_encode(text)) for doc_id, text in rows]
    )


def test_encoding_matches_tiktoken_when_ranks_are_not_in_merge_order(spark):
    rng = Random(3)
    tokens = list(
        dict.fromkeys(
            bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(70)
        )
    )
    vocabulary = Vocabulary(
        {
            token: rank
            for rank, token in enumerate([bytes([i]) for i in range(256)] + tokens)
        }
    )
    rows = list(enumerate("".join(rng.choices("aabbcc ", k=200)) for _ in range(30)))
    reference_encode = build_reference_encoder(vocabulary)
    encoded_df = encode(make_documents_df(spark, rows), vocabulary).select(
        "doc_id", "ids"
    )
    assert_same_rows(
        encoded_df, [(doc_id, reference_encode(text)) for doc_id, text in rows]
    )


def test_decode_accepts_null_arrays_and_rejects_unknown_ids(spark, vocabulary):
    assert (
        collect_sorted_rows(
            decode(table(spark, [(None,), ([],)], "ids array<long>"), vocabulary),
            "decoded",
        )
        == [(b"",)] * 2
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode(table(spark, [([5, 10**6],)], "ids array<int>"), vocabulary).collect()


def test_token_counts_match_sentencepiece(spark, rows):
    model = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    counts_df = count_tokens(
        make_documents_df(spark, rows), get_tokenizer_path(PIECE_MODEL)
    ).select("doc_id", "n_tokens")
    assert_same_rows(
        counts_df, [(doc_id, len(model.encode(text or ""))) for doc_id, text in rows]
    )


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert encode_and_decode(make_documents_df(spark, []), vocabulary).collect() == []
    assert (
        count_tokens(
            make_documents_df(spark, []), get_tokenizer_path(PIECE_MODEL)
        ).collect()
        == []
    )


def test_sample_data_reports_match_reference_tokenizers_without_shuffle(
    spark, sample_dir, vocabulary
):
    model = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    reference_encode = build_reference_encoder(vocabulary)
    expected_digests, expected_counts = [], []
    for doc_id, text in collect_sorted_rows(
        read_text_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = reference_encode(text)
        n_tokens = len(model.encode(text))
        text_bytes = text.encode()
        serialized_ids = ",".join(map(str, ids)).encode()
        expected_digests.append(
            (
                doc_id,
                len(ids),
                sha256(serialized_ids).hexdigest(),
                sha256(text_bytes).hexdigest(),
            )
        )
        expected_counts.append((doc_id, len(text_bytes), n_tokens, n_tokens > 4096))
    for query, expected in (
        (byte_pair_round_trip, expected_digests),
        (document_token_counts, expected_counts),
    ):
        assert_same_rows(query(spark, sample_dir), expected)
        assert "Exchange" not in get_physical_plan(query(spark, sample_dir))
