"""SentencePiece encoding and decoding of a corpus using the ``tokenizers`` library. Neither needs a shuffle."""

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tillstar.llm.batches import (
    WordCache,
    Words,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    cache_per_worker,
    segment_sums,
    with_batch_columns,
)
from tillstar.llm.frames import text_or_empty
from tillstar.llm.piece_model import (
    SPACE_MARKER,
    IDENTITY_NORMALISER_SPEC,
    parse_piece_model,
)
from tillstar.llm.tables import read_piece_model

_SPACE = ord(" ")


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    n_threads: int = 2,
    verify: bool = True,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each text, without BOS or EOS tokens. Null text yields no tokens.

    Each task batch-encodes its uncached words on ``n_threads`` threads. Literal special tokens such as
    ``<s>`` are encoded as ordinary text. With ``verify``, also adds:

    - ``parity``: whether the SentencePiece library produces the same IDs for every word of the text.
    - ``round_trips``: whether decoding the IDs reproduces the text. This is false if normalisation changes
      the text, the model has no piece for a character, or the text contains the space marker U+2581.

    Rows are encoded independently. See :mod:`tillstar.llm` for other edge cases.
    """
    get_codec = cache_per_worker(
        docs.sparkSession,
        PieceCodec,
        _read_validated_model(model_path),
        n_threads,
        verify,
    )

    def encode_batch(texts: pa.Array) -> dict:
        ids, parity = get_codec().encode(texts)
        checks = (
            {
                "parity": parity,
                "round_trips": pc.equal(get_codec().decode_bytes(ids), texts),
            }
            if verify
            else {}
        )
        return {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
        } | checks

    output_schema = "token_ids array<int>, n_tokens long" + (
        ", parity boolean, round_trips boolean" if verify else ""
    )
    return with_batch_columns(
        docs,
        encode_batch,
        output_schema,
        make_valid_utf8(text_or_empty()).cast("binary"),
    )


def decode_pieces(encoded_docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded_text`` column.

    A null array decodes to an empty string. Control IDs are skipped, null or out-of-vocabulary IDs decode
    to the model's unknown-token placeholder, and each invalid UTF-8 byte becomes U+FFFD.
    """
    get_codec = cache_per_worker(
        encoded_docs.sparkSession, PieceCodec, _read_validated_model(model_path)
    )

    def decode_batch(ids: pa.Array) -> dict:
        return {"decoded_text": get_codec().decode(ids)}

    ids = coalesce(col("token_ids").cast("array<long>"), array())
    return with_batch_columns(encoded_docs, decode_batch, "decoded_text string", ids)


class PieceCodec:
    """Encodes and decodes Arrow batches within a single Python worker."""

    def __init__(self, model_bytes: bytes, n_threads: int = 1, verify: bool = False):
        # tokenizers sizes its thread pool on first use and defaults to all cores on the machine.
        os.environ.setdefault("RAYON_NUM_THREADS", str(n_threads))
        model = parse_piece_model(model_bytes)
        self._normaliser = model.normaliser()
        self._tokenizer = model.tokenizer()
        self._dummy_prefix = model.dummy_prefix
        self._squeeze_spaces = model.squeeze_spaces
        self._by_word = model.stays_within_words()
        self._surfaces = pa.array(
            [*model.surfaces(), model.unknown_surface], pa.binary()
        )
        self._original = (
            SentencePieceProcessor(model_proto=model_bytes + IDENTITY_NORMALISER_SPEC)
            if verify
            else None
        )
        self._encoded = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each UTF-8 text's token IDs and whether all its words passed the parity check (true if disabled)."""
        words = self._split(self._normalise(texts))
        encoded = self._encoded(words.vocabulary)
        is_mismatch = encoded.field("differs").to_numpy(zero_copy_only=False)
        return (
            to_list_array(*words.expand(encoded.field("ids"))),
            segment_sums(is_mismatch[words.codes], words.offsets) == 0,
        )

    def decode_bytes(self, ids: pa.Array) -> pa.Array:
        unknown_index = len(self._surfaces) - 1
        flat_ids = ids.flatten().fill_null(unknown_index).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_index), flat_ids, unknown_index
        )
        data, offsets = flatten_bytes(self._surfaces.take(flat_ids))
        row_offsets = ids.offsets.to_numpy()
        texts = to_binary_array(data, offsets[row_offsets - row_offsets[0]])
        if self._squeeze_spaces:
            return pc.replace_substring_regex(texts, "^ +", "", max_replacements=1)
        if not self._dummy_prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        escaped = (
            text.decode(errors="surrogateescape")
            for text in self.decode_bytes(ids).to_pylist()
        )
        return pa.array(
            [re.sub("[\udc80-\udcff]", "�", text) for text in escaped], pa.string()
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        if self._normaliser is not None:
            texts = pa.array(
                [self._normaliser.normalize_str(text) for text in texts.to_pylist()],
                pa.string(),
            )
        if self._dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARKER, " ")

    def _split(self, texts: pa.Array) -> Words:
        """Split before each run of spaces, or only between texts if the model's pieces cross word boundaries."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        return Words(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, offsets),
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        texts = [word.decode() for word in words]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        expected_ids = (
            ids
            if self._original is None
            else self._original.encode(texts, num_threads=1)
        )
        is_mismatch = pa.array(
            [actual != expected for actual, expected in zip(ids, expected_ids)],
            pa.bool_(),
        )
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.list_(pa.int32())), is_mismatch], ["ids", "differs"]
        )


def _read_validated_model(path: str | None) -> bytes:
    """Read and validate the model file, so an unusable model fails on the driver rather than in a task."""
    model_bytes = read_piece_model(path)
    parse_piece_model(model_bytes)
    return model_bytes
