"""Tests for encoding and decoding parity with the SentencePiece library. Small test models are serialized by hand."""

import random
import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import documents, edge_case_rows, collect_and_check_rows
from tests.support import make_df
from tillstar.llm.piece_model import PieceType, parse_piece_model
from tillstar.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tillstar.llm.tables import read_piece_model

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\t",
    "a",
    "b",
    "ab",
    "c",
    "é",
    "ﬁ",
    "Ａ",
    "😀",
    "▁",
    "<s>",
    "the",
    "12",
    ".",
]


def field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 0x80
            else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
        )

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_unigram_model(
    byte_fallback: bool, extra_pieces: tuple[str, ...] = (), settings: bytes = b""
) -> bytes:
    rng = random.Random(0)
    texts = ["▁", *"abc<>s", "▁a", "ab", "▁ab", "bc", "abc", "▁c", *extra_pieces]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256) if byte_fallback
    ]
    pieces += [(text, -rng.uniform(2, 9), PieceType.NORMAL) for text in texts]
    serialized = [
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    ]
    return (
        b"".join(serialized)
        + field(2, field(3, 1) + field(35, int(byte_fallback)))
        + settings
    )


@cache
def codecs(name: str) -> tuple[PieceCodec, SentencePieceProcessor]:
    model_proto = {
        "byte pairs": read_piece_model,
        "unigram": lambda: build_unigram_model(True),
        "no fallback": lambda: build_unigram_model(
            False, settings=field(3, field(3, 0) + field(4, 0))
        ),
        "across words": lambda: build_unigram_model(True, ("a▁b",)),
        "character map": lambda: build_unigram_model(
            True,
            settings=SentencePieceNormalizer(
                rule_name="nmt_nfkc"
            ).serialized_model_proto()
            + field(3, field(3, 1) + field(4, 1) + field(5, 1)),
        ),
    }[name]()
    return PieceCodec(model_proto, verify=True), SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.mark.parametrize(
    "name", ["byte pairs", "unigram", "no fallback", "across words", "character map"]
)
@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_and_decoded_text_match_sentencepiece(name, texts):
    codec, reference = codecs(name)
    token_ids, parity = codec.encode(pa.array(texts).cast(pa.binary()))
    assert token_ids.to_pylist() == reference.encode(texts) and parity.all()
    assert codec.decode(token_ids).to_pylist() == [
        reference.decode(ids) for ids in token_ids.to_pylist()
    ]


def test_encoding_mismatch_fails_parity_check():
    codec = PieceCodec(build_unigram_model(True), verify=True)
    assert codec.encode(pa.array([b"abc", b"abc <0x41>"]))[1].tolist() == [True, True]
    codec._tokenizer = parse_piece_model(build_unigram_model(False)).tokenizer()
    assert codec.encode(pa.array([b"abc", b"abc cab"]))[1].tolist() == [True, False]


def test_documents_round_trip(spark):
    rows = [*edge_case_rows(), (1, "  <s> two  spaces "), (2, "a▁b")]
    reference = SentencePieceProcessor(model_proto=read_piece_model())
    for row in collect_and_check_rows(
        decode_pieces(encode_pieces(documents(spark, rows))), rows
    ):
        text = row.text or ""
        assert (row.token_ids, row.n_tokens, row.parity) == (
            reference.encode(text),
            len(row.token_ids),
            True,
        )
        assert (row.decoded_text, row.round_trips) == (
            text.replace("▁", " "),
            "▁" not in text,
        )


def test_decode_handles_null_special_and_invalid_token_ids(spark):
    lead_byte_id = SentencePieceProcessor(model_proto=read_piece_model()).piece_to_id(
        "<0xE2>"
    )
    id_lists = [None, [], [1, 2], [0], [-1], [2**40], [None], [lead_byte_id]]
    decoded_df = decode_pieces(
        make_df(spark, enumerate(id_lists), "place int, token_ids array<bigint>")
    ).orderBy("place")
    assert [row.decoded_text.strip() for row in decoded_df.collect()] == [
        "",
        "",
        "",
        *"⁇⁇⁇⁇",
        "�",
    ]
    assert decode_pieces(encode_pieces(documents(spark, []))).collect() == []


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"no model",
        build_unigram_model(True)[:-3],
        build_unigram_model(True, settings=field(2, field(3, 4))),
    ],
)
def test_rejects_corrupt_or_unsupported_model(content):
    with pytest.raises(ValueError):
        parse_piece_model(content)
