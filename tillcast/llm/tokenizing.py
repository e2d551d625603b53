"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcast.llm import arrays
from tillcast.llm.arrays import Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_ID_LISTS = pa.list_(pa.uint32())
_BYTES_PER_CALL = 64 << 10


def default_encoder(tokenizer_dir: str | None = None) -> "Encoder":
    """Load the word-level BPE encoder from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {DEFAULT_VOCABULARY}, or set TOKENIZER_DIR"
        )
    return CachedWordEncoder.from_file(os.path.join(tokenizer_dir, DEFAULT_VOCABULARY))


@dataclass
class Encoder:
    """An encoder for any tokenizer. Stores the JSON definition so executors do not need the file."""

    definition: str = field(repr=False)

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        """Load an encoder from a tokenizer JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it. No special tokens are added."""
        encoded = self._encode_each(texts)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _ID_LISTS)]
        for batch in arrays.iter_text_slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _ID_LISTS))
        return pa.concat_arrays(chunks)


@dataclass
class CachedWordEncoder(Encoder):
    """A much faster encoder that tokenizes each distinct word once, caching up to ``memory_bytes`` of words and ids.

    The output matches ``Encoder`` if the tokenizer discards whitespace and tokenizes each word independently.
    """

    memory_bytes: int = 64 << 20

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts)
        dict_encoded = words.values.dictionary_encode()
        packed_ids = self._memory.recall(dict_encoded.dictionary)
        uncached_words = dict_encoded.dictionary.filter(packed_ids.is_null())
        new_ids = arrays.pack_binary(*super().encode(uncached_words))
        self._memory.add(uncached_words, new_ids)
        packed_ids = pc.replace_with_mask(packed_ids, packed_ids.is_null(), new_ids)
        ids, offsets = arrays.unpack_binary(
            packed_ids.take(dict_encoded.indices), np.uint32
        )
        return ids, offsets[arrays.lengths_to_offsets(words.counts)]

    @cached_property
    def _memory(self) -> "_WordMemory":
        return _WordMemory(self.memory_bytes)


class _WordMemory:
    """A fixed-size cache that stores words and packed token ids as alternating entries, starting with the empty word.

    Lookups locate an entry by hash and then compare the word, so collisions affect only performance.
    """

    def __init__(self, size: int) -> None:
        self._data = np.zeros(size, np.uint8)
        self._bounds, self._slots = np.zeros((2, size // 16 + 3), np.int32)
        self._entries = 2

    def recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, or null on a cache miss."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        entries = pa.Array.from_buffers(pa.binary(), self._entries, buffers)
        indices = self._slots[self._slots_of(words)]
        indices[indices >= self._entries] = 0
        return pc.if_else(
            pc.equal(entries.take(indices), words.cast(pa.binary())),
            entries.take(indices + 1),
            None,
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache the words unless they exceed capacity. When full, evict the newer half, as frequent words come early."""
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        data, offsets = arrays.unpack_binary(
            pa.concat_arrays([words.cast(pa.binary()), ids]).take(interleaved_indices),
            np.uint8,
        )
        max_start_byte = len(self._data) - len(data)
        max_start_entry = len(self._bounds) - len(offsets)
        if max_start_byte < 0 or max_start_entry < 2:
            return
        start_entry = self._entries
        while (
            start_entry > max_start_entry or self._bounds[start_entry] > max_start_byte
        ):
            start_entry = 2 * max(start_entry // 4, 1)
        start_byte = self._bounds[start_entry]
        self._data[start_byte : start_byte + len(data)] = data
        self._bounds[start_entry : start_entry + len(offsets)] = start_byte + offsets
        self._entries = start_entry + len(interleaved_indices)
        self._slots[self._slots_of(words)] = np.arange(start_entry, self._entries, 2)

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        return Words(words, np.array([len(words)])).hashes() % len(self._slots)
