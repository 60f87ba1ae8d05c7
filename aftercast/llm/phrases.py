"""Exact multi-pattern substring search that does not rely on spaces between words."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aftercast.llm.arrays import flatten_to_bytes, splitmix64

_KANA_AND_HAN = "々-ヿ㐀-鿿豈-﫿ｦ-ﾟ\U00020000-\U0003ffff"
_HANGUL = "가-힣"
_SOUTHEAST_ASIAN = "฀-໿က-႟ក-៿"
_SYLLABLE_PATTERN = re.compile(f"[{_KANA_AND_HAN}{_HANGUL}]")
_UNSPACED_SCRIPT_PATTERN = re.compile(f"[{_KANA_AND_HAN}{_SOUTHEAST_ASIAN}]")
_SLOT_BITS = 22


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and strip everything except letters, digits and combining marks."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM]+", "")


def weighted_length(text: str) -> int:
    """Return the character count, with each Chinese, Japanese or Korean syllable counted as three."""
    return len(text) + 2 * len(_SYLLABLE_PATTERN.findall(text))


def has_unspaced_script(text: str) -> bool:
    """Return whether the text contains characters from a script written without spaces between words."""
    return _UNSPACED_SCRIPT_PATTERN.search(text) is not None


class PhraseIndex:
    """Index of non-empty UTF-8 phrases that uses byte prefixes to find candidate match positions and lengths."""

    def __init__(self, phrases: Iterable[bytes]):
        self._phrases = set(phrases)
        prefix_length = min([8, *map(len, self._phrases)])
        self._mask = np.uint64(2 ** (8 * prefix_length) - 1)
        self._lengths = defaultdict(set)
        for phrase in self._phrases:
            self._lengths[int.from_bytes(phrase[:prefix_length], "little")].add(
                len(phrase)
            )
        self._opens = np.zeros(2**_SLOT_BITS, bool)
        self._opens[
            splitmix64(np.fromiter(self._lengths, np.uint64)) >> 64 - _SLOT_BITS
        ] = True

    def find(self, texts: pa.Array) -> Iterator[tuple[int, bytes]]:
        """Yield (text index, phrase) for every occurrence of an indexed phrase."""
        data, offsets = flatten_to_bytes(texts)
        prefixes = (
            np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
            & self._mask
        )
        starts = np.flatnonzero(self._opens[splitmix64(prefixes) >> 64 - _SLOT_BITS])
        content = data.tobytes()
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        for start, text_id, prefix in zip(
            starts.tolist(), text_ids.tolist(), prefixes[starts].tolist()
        ):
            for length in self._lengths.get(prefix, ()):
                if (
                    phrase := content[start : start + length]
                ) in self._phrases and start + length <= offsets[text_id + 1]:
                    yield text_id, phrase
