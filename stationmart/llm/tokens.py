"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationmart.llm.batches import (
    WHITE_SPACE,
    Words,
    iter_text_chunks,
    lengths_to_offsets,
    build_translation_table,
)
from stationmart.llm.documents import as_valid_utf8

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 500_000
# Larger chunks need fewer distinct-word lookups per byte.
_CHUNK_BYTES = 1 << 21
_TRANSLATION_TABLE = build_translation_table(WHITE_SPACE, lower_case=False)
# Sample text used to detect whether a vocabulary's tokens depend on whitespace or cross word boundaries.
_PROBE_TEXT = "It's one,  two\tthree...\n\n(4.5 four)! Five? six.seven "
_PIECE_SCHEMA = pa.schema(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: Path | str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id` and split the ids into pieces of `max_tokens`; only the last may be shorter.

    `tokenizer_path` is a `tokenizers` JSON file, which only has to exist on the driver. Returns `doc_id`, `piece`
    (0-based), `start`, `length`, and the `ids` packed as little-endian unsigned 32-bit integers.

    A null or empty text produces only `end_id`. Duplicate rows and rows with a null id each get their own pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    tokenize = partial(
        _tokenize_batches, shared=shared, max_tokens=max_tokens, end_id=end_id
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), as_valid_utf8().cast("binary").alias("bytes")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, max_tokens: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Workers reuse their broadcast value across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _Encoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    for batch in batches:
        for first_row, texts in iter_text_chunks(batch["bytes"], _CHUNK_BYTES):
            rows, pieces = [], []
            for row, ids in enumerate(encoder.encode(texts).to_pylist(), first_row):
                ids += end_bytes
                for piece, start in enumerate(
                    range(0, len(ids) // id_size, max_tokens)
                ):
                    piece_bytes = ids[id_size * start : id_size * (start + max_tokens)]
                    rows.append(row)
                    pieces.append(
                        (piece, start, len(piece_bytes) // id_size, piece_bytes)
                    )
            yield pa.record_batch(list(zip(*pieces)), _PIECE_SCHEMA).add_column(
                0, "doc_id", batch["doc_id"].take(rows)
            )


class _Encoder:
    """Encodes texts as packed token ids, caching the ids per word if tokens never cross word boundaries."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.known = pa.schema(
            {"word": pa.string(), "ids": pa.large_binary()}
        ).empty_table()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last_ids = [
            id_
            for token, id_ in self.tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
        self.is_wordwise = bool(suffix) and self._by_words(
            [_PROBE_TEXT.encode()]
        ) == self._one_by_one([_PROBE_TEXT])

    def encode(self, texts: list[bytes]) -> pa.Array:
        if self.is_wordwise:
            return self._by_words(texts)
        return pa.concat_arrays([self._one_by_one([text.decode()]) for text in texts])

    def _by_words(self, texts: list[bytes]) -> pa.Array:
        words, text_offsets = _split_words(texts)
        encoded = words.dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(text_offsets, ids), pa.scalar(b"", ids.type)
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's packed ids. The cache retains the first words seen, which include the frequent ones."""
        cache_indices = (
            pc.index_in(distinct_words, self.known["word"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_alpha = pc.utf8_is_alpha(distinct_words).to_numpy(zero_copy_only=False)
        cache = self.known
        for encode, mask in ((self._in_lines, is_alpha), (self._one_by_one, ~is_alpha)):
            misses = np.flatnonzero((cache_indices < 0) & mask)
            cache_indices[misses], words = len(cache) + np.arange(
                len(misses)
            ), distinct_words.take(misses)
            ids = encode(words.to_numpy(zero_copy_only=False).tolist())
            cache = pa.concat_tables([cache, pa.table({"word": words, "ids": ids})])
        self.known = cache[:MAX_CACHED_WORDS]
        return cache["ids"].take(cache_indices).combine_chunks()

    def _in_lines(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words in space-joined batches, which is twice as fast, then split at end-of-word tokens."""
        ids, _ = self._flat_ids(
            [
                " ".join(words[start : start + 256])
                for start in range(0, len(words), 256)
            ]
        )
        ends = np.flatnonzero(np.isin(ids, self.last_ids, kind="table")) + 1
        return (
            _pack_ids(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._one_by_one(words)
        )

    def _one_by_one(self, texts: list[str]) -> pa.Array:
        return _pack_ids(*self._flat_ids(texts))

    def _flat_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
            list(map(len, id_lists))
        )


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * ID_TYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all words and each text's offset into them. A trailing period or comma after a-z is a separate word."""
    words = Words.split(texts, _TRANSLATION_TABLE)
    last_positions = words.offsets[1:] - 2
    prev_bytes = words.data[last_positions - 1]
    split_indices = np.flatnonzero(
        np.isin(words.data[last_positions], list(b".,"))
        & (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
    )
    split_words = words._replace(
        offsets=np.insert(
            words.offsets, split_indices + 1, last_positions[split_indices]
        )
    ).to_arrow()
    return pc.ascii_rtrim(
        split_words.cast(pa.string()), " "
    ), words.text_offsets + split_indices.searchsorted(words.text_offsets)
