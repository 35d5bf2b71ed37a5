"""Tokenize documents with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer

from aisleseat.llm.batches import split_batches, split_text_segments
from aisleseat.llm.columns import text_bytes

# Token ids are packed as contiguous unsigned 32-bit little-endian integers.
ID_TYPE = np.dtype("<u4")
# Word cache size limit: about 100 MB per Python worker.
REMEMBERED_WORDS = 600_000

_BATCH_BYTES = 2**21
_WORD_SEPARATOR = "\n"
_WORDS_PER_CALL = 200
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
# Used to detect whether a tokenizer treats whitespace only as a word boundary, and whether it is
# also case-insensitive and splits on punctuation.
_PROBE_TEXT = " It's 42  o'Clock,\tSaid,\nTHE Café.\r\n\n\v\f\N{COMBINING ACUTE ACCENT}x 世界 ... end "


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``id`` and its binary-packed token ``ids``, terminated by ``end_id``.

    Null text is treated as empty. The tokenizer file is read on the driver and broadcast.
    """
    encoder = _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder_bc = docs.sparkSession.sparkContext.broadcast(_PickleByValue(encoder))
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            ids = [
                ids + eos_bytes
                for ids in encoder_bc.value.encode(batch["text"].to_pylist())
            ]
            yield pa.record_batch(
                [batch["id"], pa.array(ids, pa.binary())], names=["id", "ids"]
            )

    texts = docs.select(col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return texts.mapInArrow(encode_batches, texts.toDF("id", "ids").schema)


class _PickleByValue:
    """Unpickles as ``value``, even on an executor that cannot import the value's class."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class _Encoder:
    """Caches token ids per word if the tokenizer drops whitespace; otherwise encodes whole texts.

    Most words in a corpus are repeats, so caching gives the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer: Tokenizer | None = None
        self._break_id: int | None = None
        self._simplifies = False
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        if self._tokenizer is None:
            self._load()
        if self._break_id is None:
            return [self._ids([text]).tobytes() for text in texts]
        if max(map(len, texts)) <= _BATCH_BYTES:
            return self._by_words(texts)
        return [
            b"".join(self._by_words([part])[0] for part in split_text_segments(text))
            for text in texts
        ]

    def _load(self) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = _PROBE_TEXT.encode()
        expected_ids = self._ids([probe])
        if np.array_equal(expected_ids, self._ids(probe.split())):
            normalized = " ".join(
                _normalize_words(pa.array(_PROBE_TEXT.split())).to_pylist()
            ).encode()
            self._simplifies = np.array_equal(expected_ids, self._ids([normalized]))
            self._tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
            self._break_id = self._tokenizer.token_to_id(_WORD_SEPARATOR)

    def _ids(self, texts: Sequence[bytes]) -> np.ndarray:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )

    def _by_words(self, texts: Sequence[bytes]) -> list[bytes]:
        def encode_normalized(words: pa.Array) -> pa.Array:
            return _encode_by_word(_normalize_words(words), self._recall)

        strings = pa.array(texts, pa.binary()).view(pa.string())
        return _encode_by_word(
            strings, encode_normalized if self._simplifies else self._recall
        ).to_pylist()

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        cache = self._known
        # Evict the most recently added words, since they tend to be the rarest.
        if len(cache) > REMEMBERED_WORDS:
            for _ in range(len(cache) // 4):
                cache.popitem()
        words = distinct_words.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        self._learn(list(filterfalse(cache.__contains__, words)))
        return pa.array(list(map(cache.__getitem__, words)), pa.binary())

    def _learn(self, words: list[bytes]) -> None:
        """Encode words in batches, with a separator token after each word, and cache their ids."""
        sep = _WORD_SEPARATOR.encode()
        starts = range(0, len(words), _WORDS_PER_CALL)
        ids = self._ids(
            [sep.join(words[i : i + _WORDS_PER_CALL]) + sep for i in starts]
        )
        packed, id_size = ids.tobytes(), ID_TYPE.itemsize
        sep_offsets = [
            -id_size,
            *(np.flatnonzero(ids == self._break_id) * id_size).tolist(),
        ]
        encoded = [
            packed[start + id_size : end] for start, end in pairwise(sep_offsets)
        ]
        self._known.update(zip(words, encoded, strict=True))


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Concatenate the token ids of each text's words, encoding each distinct word only once."""
    word_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = word_lists.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,``, which leaves far fewer distinct words to cache."""
    normalized = pc.ascii_lower(words)
    for punctuation in ".,":
        normalized = pc.replace_substring(normalized, punctuation, f" {punctuation}")
    return pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalized, words)
