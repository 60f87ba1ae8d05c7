"""Count tokens under a SentencePiece BPE model without materialising the tokens.

A text starts as one symbol per character, or one per byte for out-of-vocabulary characters. Each merge removes one
symbol, so the token count is the number of initial symbols minus the number of merges. The SentencePiece library is
only used to load the model and normalise the text. No shuffle is needed.
"""

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from aftercast.llm.merging import merge_pairs
from aftercast.llm.texts import with_small_arrow_batches, apply_text_udf

# Normalised text uses U+2581 for spaces. No piece has it after a different character, so merges stay within words.
_WORD_PATTERN = re.compile("▁+[^▁]*|[^▁]+")
_MAX_CACHE_CHARACTERS = 6_000_000


def _get_piece_ranks(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the merge rank of each non-reserved piece. The highest-scoring piece has the lowest rank."""
    ids = range(model.get_piece_size())
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    ranks = {
        model.id_to_piece(i): -model.get_score(i)
        for i in ids
        if not any(check(i) for check in reserved_checks)
    }
    has_integer_ranks = all(rank.is_integer() for rank in ranks.values())
    if not (
        has_integer_ranks
        and sum(map(model.is_byte, ids)) == 256
        and all(map(_WORD_PATTERN.fullmatch, ranks))
    ):
        raise ValueError(
            "expected a byte-pair model with byte fallback whose pieces do not span words"
        )
    return ranks


class _TokenCountCache(dict):
    """Cache of token counts by word, populated lazily and cleared when it exceeds its size limit."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self._ranks = ranks
        self._alphabet = {piece for piece in ranks if len(piece) == 1}
        self._characters = 0

    def __missing__(self, word: str) -> int:
        if self._characters > _MAX_CACHE_CHARACTERS:
            self.clear()
            self._characters = 0
        self._characters += len(word)
        n_symbols = len(word)
        if not self._alphabet.issuperset(word):
            n_symbols = sum(
                1 if character in self._alphabet else len(character.encode())
                for character in word
            )
        count = self[word] = n_symbols - merge_pairs(word, self._ranks)[0]
        return count


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``docs`` with ``n_tokens`` added or replaced. ``model_path`` is read on the driver.

    BOS and EOS tokens are not counted, and special token names are treated as ordinary text. Null and empty texts
    have zero tokens, long texts are never truncated, and each row is counted independently.
    """
    model_bytes = Path(model_path).read_bytes()
    ranks = _get_piece_ranks(SentencePieceProcessor(model_proto=model_bytes))

    def count_chunk_tokens(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        normalise = SentencePieceProcessor(model_proto=model_bytes).normalize
        get_token_count = _TokenCountCache(ranks).__getitem__
        for texts in chunks:
            words_per_text = (
                _WORD_PATTERN.findall(normalise(text)) for text in texts.to_pylist()
            )
            yield pa.array(
                [sum(map(get_token_count, words)) for words in words_per_text],
                pa.int64(),
            )

    return with_small_arrow_batches(docs).withColumn(
        "n_tokens", apply_text_udf(count_chunk_tokens, "long")
    )
