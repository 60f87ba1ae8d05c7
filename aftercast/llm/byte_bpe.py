"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB queries within each Spark partition.

Text is pre-tokenized into words with the vocabulary's split pattern. Each word not yet in the task's cache is expanded
to one row per token position. A recursive query joins these rows to the merge table and merges each word's leftmost
lowest-rank pair until no mergeable pair remains. Decoding joins token ids to their bytes and concatenates them in
order. There is no shuffle, and each task's in-memory database holds the vocabulary and one chunk of text.
"""

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain, count, islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from aftercast.llm.arrays import (
    counts_to_offsets,
    flatten_to_bytes,
    counts_to_group_ids,
    concat_ranges,
)
from aftercast.llm.merging import merge_pairs
from aftercast.llm.texts import (
    chunks_by_size,
    with_small_arrow_batches,
    apply_text_udf,
    struct_array,
)

# The published pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The `regex` module recognises them, but tiktoken treats them as
# symbols when splitting text.
_RECENT_UNICODE_CHARACTERS = (
    "[՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢꟱꭬꭭"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)

# The query rewrites a word once per merge, which is quadratic. Longer words use an equivalent heap-based algorithm.
_MAX_SQL_WORD_LENGTH = 1024
_MAX_CACHE_BYTES = 2**22
_ENCODE_BATCH_BYTES = 2**21
_DECODE_BATCH_TOKENS = 2**18
_DATABASE_SETTINGS = {"threads": 1, "temp_directory": ""}

# A token spans the bytes [start, stop) of its word, and its id is its rank. Merging a pair drops the left row,
# extends the right row to cover both tokens, and updates `following` on the preceding row.
MERGE_WORDS_SQL = """
WITH RECURSIVE state(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM positions
    UNION ALL (
        WITH best AS (
            SELECT word, min((merged::BIGINT << 32) | (start::BIGINT << 16) | stop) AS choice
            FROM state JOIN merges USING (token, following)
            GROUP BY word
        ), chosen AS (
            SELECT word, (choice >> 32)::INTEGER AS merged,
                   ((choice >> 16) & 65535)::INTEGER AS pair_start, (choice & 65535)::INTEGER AS pair_middle
            FROM best
        )
        SELECT word,
               CASE WHEN start = pair_middle THEN pair_start ELSE start END,
               stop,
               CASE WHEN start = pair_middle THEN merged ELSE token END,
               CASE WHEN stop = pair_start THEN merged ELSE following END,
               merged IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, start, token FROM state WHERE settled
"""

DECODE_SQL = """
SELECT text, count(*) AS n_tokens, unhex(string_agg(spelling, '' ORDER BY place)) AS decoded
FROM tokens JOIN spellings USING (token)
GROUP BY text
"""


class Vocabulary:
    """The token ranks and split pattern of a byte-level BPE vocabulary. Serialized with every task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.byte_tokens = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], token)
            for token in ranks
            for i in range(1, len(token))
        )
        merges = [
            [ranks[part] for part in split]
            for split in splits
            if split[0] in ranks and split[1] in ranks
        ]
        self.merges = np.array(merges, np.int32).reshape(-1, 3)

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file (one base64 token and its rank per line) from the driver's file system."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class _BpeCodec:
    """A per-task BPE encoder and decoder, with a DuckDB connection and a cache of token ids by word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pattern = regex.compile(vocabulary.pattern)
        self._database = duckdb.connect(config=_DATABASE_SETTINGS)
        ids = pa.array(vocabulary.ranks.values(), pa.int32())
        hex_tokens = [token.hex() for token in vocabulary.ranks]
        self._database.from_arrow(
            pa.table({"token": ids, "spelling": hex_tokens})
        ).create("spellings")
        merges = pa.table(list(vocabulary.merges.T), ["token", "following", "merged"])
        self._database.from_arrow(merges).create("merges")
        self._forget_words()

    def close(self) -> None:
        self._database.close()

    def _forget_words(self) -> None:
        self._numbers = defaultdict(count().__next__)
        self._counts, self._ids, self._bytes = (
            np.empty(0, np.int64),
            np.empty(0, np.int32),
            0,
        )

    def _query(self, sql: str, view_name: str, **columns: np.ndarray) -> pa.Table:
        self._database.register(
            view_name,
            pa.table({key: values.astype(np.int32) for key, values in columns.items()}),
        )
        return self._database.sql(sql).to_arrow_table()

    def _contract(self, words: dict[int, bytes]) -> np.ndarray:
        """Apply BPE merges to the words and return rows of (word id, start offset, token id)."""
        data, offsets = flatten_to_bytes(pa.array(words.values(), pa.binary()))
        lengths = np.diff(offsets)
        tokens = self._vocabulary.byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        word_ids = np.repeat(list(words), lengths)
        starts = concat_ranges(0, lengths)
        rows = self._query(
            MERGE_WORDS_SQL,
            "positions",
            word=word_ids,
            start=starts,
            token=tokens,
            following=next_tokens,
        )
        return np.column_stack([column.to_numpy() for column in rows.columns])

    def _learn(self, words: list[bytes]) -> None:
        ranks = self._vocabulary.ranks
        sql_words = {}
        token_rows = []
        for word_id, word in enumerate(words):
            if word in ranks:
                token_rows.append((word_id, 0, ranks[word]))
            elif len(word) <= _MAX_SQL_WORD_LENGTH:
                sql_words[word_id] = word
            else:
                spans = enumerate(merge_pairs(word, ranks)[1])
                token_rows += [
                    (word_id, start, ranks[word[start:end]])
                    for start, end in spans
                    if end > start
                ]
        word_ids, starts, tokens = np.vstack(
            [self._contract(sql_words), np.array(token_rows, np.int32).reshape(-1, 3)]
        ).T
        self._ids = np.concatenate([self._ids, tokens[np.lexsort((starts, word_ids))]])
        self._counts = np.concatenate(
            [self._counts, np.bincount(word_ids, minlength=len(words))]
        )
        self._bytes += sum(map(len, words))

    def _split(self, text: str, has_recent_characters: bool) -> list[str]:
        if not has_recent_characters:
            return self._pattern.findall(text, concurrent=False)
        masked_text = regex.sub(
            _RECENT_UNICODE_CHARACTERS, "\N{REPLACEMENT CHARACTER}", text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._bytes > _MAX_CACHE_BYTES:
            self._forget_words()
        has_recent_chars = pc.match_substring_regex(
            texts, _RECENT_UNICODE_CHARACTERS
        ).to_pylist()
        word_arrays = [
            pa.array(words, pa.binary())
            for words in map(self._split, texts.to_pylist(), has_recent_chars)
        ]
        dict_array = pa.concat_arrays(word_arrays).dictionary_encode()
        distinct_word_ids = np.fromiter(
            map(self._numbers.__getitem__, dict_array.dictionary.to_numpy(False)),
            np.int64,
        )
        self._learn(list(islice(self._numbers, len(self._counts), None)))
        word_ids = distinct_word_ids[dict_array.indices.to_numpy()]
        token_counts = self._counts[word_ids]
        offsets = counts_to_offsets(token_counts)[
            counts_to_offsets(list(map(len, word_arrays)))
        ]
        ids = self._ids[
            concat_ranges(counts_to_offsets(self._counts)[word_ids], token_counts)
        ]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        counts = ids.value_lengths().fill_null(0).to_numpy()
        chunks = [
            self._decode(ids[bounds], counts[bounds])
            for bounds in chunks_by_size(counts, _DECODE_BATCH_TOKENS)
        ]
        return pa.array(chain.from_iterable(chunks), pa.binary())

    def _decode(self, ids: pa.ListArray, counts: np.ndarray) -> list[bytes]:
        tokens = ids.flatten().fill_null(-1).to_numpy()
        rows = self._query(
            DECODE_SQL,
            "tokens",
            text=counts_to_group_ids(counts),
            place=concat_ranges(0, counts),
            token=tokens,
        )
        if rows["n_tokens"].to_numpy().sum() != len(tokens):
            raise ValueError("cannot decode ids that are not in the vocabulary")
        decoded = dict(zip(rows["text"].to_pylist(), rows["decoded"].to_pylist()))
        return [decoded.get(text_index, b"") for text_index in range(len(ids))]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document's full text and add or replace the ``ids`` column.

    No special tokens are used. Null and empty texts produce an empty array, and each row is encoded independently.
    """

    def encode_chunks(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        with closing(_BpeCodec(vocabulary)) as codec:
            yield from map(codec.encode, chunks)

    return with_small_arrow_batches(docs).withColumn(
        "ids", apply_text_udf(encode_chunks, "array<int>", _ENCODE_BATCH_BYTES)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. A null array is treated as empty; an unknown id is an error."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_BpeCodec(vocabulary)) as codec:
            yield from map(codec.decode, batches)

    return with_small_arrow_batches(df).withColumn(
        "decoded", arrow_udf(decode_batches, "binary")(col("ids").cast("array<int>"))
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode each row in one Python worker per task, returning ``doc_id``, ``ids`` and ``decoded``."""

    def round_trip_chunks(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        with closing(_BpeCodec(vocabulary)) as codec:
            for ids in map(codec.encode, chunks):
                yield struct_array(ids=ids, decoded=codec.decode(ids))

    result_col = apply_text_udf(
        round_trip_chunks,
        "struct<ids: array<int>, decoded: binary>",
        _ENCODE_BATCH_BYTES,
    )
    return (
        with_small_arrow_batches(docs)
        .select("doc_id", result_col.alias("coded"))
        .select("doc_id", "coded.*")
    )
