"""Convert batches of texts to token ids, encoding each distinct word only once."""

from __future__ import annotations

import codecs
import json
import re
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from houselights.llm.ragged import RaggedArray

# Each worker caches token ids for up to twice this many words, at about 170 bytes per entry.
CACHED_WORDS = 300_000
_MAX_CACHED_LENGTH = 64

# Matches a word of Latin or Cyrillic letters, which the byte-level pre-tokenizer does not split.
_SINGLE_PRETOKEN_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")
# Byte-level models map printable bytes to themselves, and the rest sequentially from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class Encoder:
    """A caching wrapper around a `tokenizers` tokenizer, built from its JSON definition.

    The tokenizer loads lazily so the encoder can be broadcast, and is then reused for the worker's
    lifetime. Special token strings are encoded as plain text, so documents cannot inject separators.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_word = _uses_default_pretokenizer(json.loads(tokenizer_json))
        self._tokenizer = self._model = None
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as little-endian unsigned 32-bit integers."""
        if self._tokenizer is None:
            self._load()
        data = RaggedArray.of_bytes(texts)
        split_mask = np.zeros(len(data.values) + 1, bool)
        if self._by_word:
            split_mask[2:-2] = _find_safe_split_points(data.values)
            # Never split before a text's last byte, where the lookahead reads from the next text.
            split_mask[data.bounds - 1] = False
        split_mask[data.bounds] = True
        words = RaggedArray(data.values, np.flatnonzero(split_mask))
        dict_encoded = words.to_binary().view(pa.string()).dictionary_encode()
        ids_by_word = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        ids = RaggedArray.of_bytes(ids_by_word.take(dict_encoded.indices))
        byte_bounds = ids.bounds[np.searchsorted(words.bounds, data.bounds)]
        return RaggedArray(ids.values.view("<u4"), byte_bounds // 4)

    def _look_up(self, words: np.ndarray) -> pa.Array:
        if len(self._recent) > CACHED_WORDS:
            self._older, self._recent = self._recent, {}
        recent_cache = self._recent
        older_cache = self._older
        ids_by_word = list(map(recent_cache.get, words))
        for i in [i for i, ids in enumerate(ids_by_word) if ids is None]:
            word = words[i]
            ids_by_word[i] = ids = older_cache.get(word) or self._tokenize(word)
            if len(word) <= _MAX_CACHED_LENGTH:
                recent_cache[word] = ids
        return pa.array(ids_by_word, pa.large_binary())

    def _tokenize(self, word: str) -> bytes:
        if self._by_word and _SINGLE_PRETOKEN_PATTERN.fullmatch(word):
            # Fast path: the word needs no splitting, so pass it directly to the model.
            pretoken, _ = codecs.charmap_decode(word.encode(), "strict", _BYTE_ALPHABET)
            ids = [token.id for token in self._model.tokenize(pretoken)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model


def _uses_default_pretokenizer(config: dict) -> bool:
    """Return whether the tokenizer splits on the default byte-level regex with no preprocessing."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over `data[2:-1]`, true where splitting before the byte preserves the tokens.

    The byte-level regex splits after a run of letters, before a space adjacent to a visible
    character, and around a newline between two visible characters. Only ASCII bytes are classified
    as letters, non-letters or visible; nothing is assumed about other bytes.
    """
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_visible = (data > 0x20) & (data < 0x7F)
    at_word_end = is_letter[1:-2] & ~is_letter[2:-1] & (data[2:-1] < 0x80)
    at_space = (data[2:-1] == ord(" ")) & (is_visible[1:-2] | is_visible[3:])
    return (
        at_word_end
        | at_space
        | (is_visible[:-3] & (data[1:-2] == ord("\n")) & is_visible[2:-1])
    )
