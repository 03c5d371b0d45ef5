"""Tokenise documents and split them into pieces that fit in a training sequence."""

import json
import os
import string
import zlib
from array import array
from functools import cache, cached_property
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from assentry.llm.arrays import offsets, segment_ids, concat_ranges
from assentry.llm.texts import map_texts

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_IDS = 8_000_000


class CachingEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that caches the token ids of each word.

    A byte-level tokenizer with the standard pre-tokenizer never merges across word boundaries, so
    a text can be encoded by concatenating the ids of its words, most of which are cache hits. Other
    tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._by_word = _supports_word_caching(config)
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        texts = texts.fill_null("")
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids_per_text = [np.array(encoding.ids, np.uint32) for encoding in encodings]
            return np.concatenate(ids_per_text), np.array(
                [len(ids) for ids in ids_per_text]
            )
        words, text_offsets = _words(texts, self._added_tokens)
        words = words.dictionary_encode()
        entries = self._entries(words.dictionary.to_numpy(zero_copy_only=False))
        entries = entries[words.indices.to_numpy()]
        starts = np.frombuffer(self._begins, np.int64)
        lengths = starts[entries + 1] - starts[entries]
        ids = np.frombuffer(self._ids, np.uint32)[
            concat_ranges(starts[entries], lengths)
        ]
        return ids, np.diff(offsets(lengths)[text_offsets])

    def _entries(self, words: np.ndarray) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._known) > _REMEMBERED_WORDS or len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        entries = np.fromiter(
            map(self._known.get, words, repeat(-1)), np.int64, len(words)
        )
        if misses := words[entries < 0].tolist():
            entries[entries < 0] = indices = range(
                len(self._known), len(self._known) + len(misses)
            )
            self._known.update(zip(misses, indices))
            [encoding] = self._tokenizer.encode_batch_fast(
                [[word.decode() for word in misses]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, np.uint32)
            byte_ends = np.cumsum([len(word) for word in misses])
            token_ends = np.searchsorted(
                np.cumsum(self._token_bytes[ids]), byte_ends, "right"
            )
            self._begins.frombytes((len(self._ids) + token_ends).tobytes())
            self._ids.frombytes(ids.tobytes())
        return entries

    def _forget(self) -> None:
        self._known, self._begins, self._ids = {}, array("q", [0]), array("I")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return byte_lengths


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_length: int,
    eos_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Return (doc_id, piece, start, length, ids_crc32) per piece, plus ``ids`` if requested.

    Each document is tokenised in full and terminated with ``eos_id``, so a null or empty text
    yields one token. Only documents longer than ``max_length`` are split: the first piece holds the
    remainder and the rest are full length. ``start`` is the piece's token offset in the document,
    and ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers. Duplicate rows
    and rows with a null id are processed normally. Other columns are ignored.
    """
    encoder = CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids, sizes = encoder.value.encode(batch["text"])
        ids, sizes = np.insert(ids, np.cumsum(sizes), eos_id).astype("<u4"), sizes + 1
        num_pieces = -(-sizes // max_length)
        row = segment_ids(num_pieces)
        piece = concat_ranges(np.zeros_like(num_pieces), num_pieces)
        end = sizes[row] - (num_pieces[row] - 1 - piece) * max_length
        length = np.minimum(end, max_length)
        bounds = offsets(length)
        return {
            "doc_id": batch["doc_id"].take(row),
            "piece": piece,
            "start": end - length,
            "length": length,
            "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])],
            "ids": pa.ListArray.from_arrays(bounds, ids.astype(np.int32)),
        }

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return map_texts(
        texts, tokenize_batch, _PIECE_SCHEMA + ", ids array<int>" * with_ids
    )


def _supports_word_caching(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(
            token["content"].isascii() and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _words(texts: pa.Array, added_tokens: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words as bytes and each text's first word index.

    Splits only where the tokenizer is guaranteed to: at whitespace after a visible character, and
    at ASCII punctuation after a letter. Texts containing any of ``added_tokens`` are not split.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = offsets([len(text) for text in encoded])
    is_boundary = np.zeros(len(data) + 1, bool)
    boundary_masks, byte_classes = _build_word_boundary_tables()
    byte_pairs = data[:-2].astype(np.uint16) << 8 | data[1:-1]
    is_boundary[2:-1] = boundary_masks.take(byte_pairs) & byte_classes.take(data[2:])
    for text, start in zip(encoded, text_offsets):
        if any(token[:1] in text and token in text for token in added_tokens):
            is_boundary[start : start + len(text)] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, text_offsets)


@cache
def _build_word_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the two lookup tables used to detect word boundaries.

    The first maps a word's last two bytes to a bitmask of the byte classes that terminate it. The
    second maps a byte to its class.
    """
    space_flag, punctuation_flag = 1, 2
    boundary_masks = np.zeros((256, 256), np.uint8)
    byte_classes = np.zeros(256, np.uint8)
    for character in map(chr, range(0x800)):
        *lead_bytes, last_byte = character.encode()
        is_visible = character.isprintable() and not character.isspace()
        mask = space_flag * is_visible + punctuation_flag * character.isalpha()
        boundary_masks[lead_bytes or slice(None), last_byte] = mask
    byte_classes[list(b" \n")], byte_classes[list(string.punctuation.encode())] = (
        space_flag,
        punctuation_flag,
    )
    return boundary_masks.ravel(), byte_classes
