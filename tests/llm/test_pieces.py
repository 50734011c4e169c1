import os
import random
import struct
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from forecourt.llm import queries
from forecourt.llm.piece_model import PieceType, PieceModel
from forecourt.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    sample_texts,
    with_conflicting_columns,
)
from tests.support import make_df, values

# Protobuf fields that override a model's settings when appended to the model file.
VARIANTS = {
    "as it is": b"",
    "unigram": b"\x12\x02\x18\x01",
    "no dummy prefix": b"\x1a\x02\x18\x00",
    "squeezed spaces": b"\x1a\x02\x20\x01",
}


def field(field_number: int, value: bytes) -> bytes:
    """Encode a length-delimited protobuf field."""
    length_groups = [
        len(value) >> shift & 0x7F
        for shift in range(0, max(len(value).bit_length(), 1), 7)
    ]
    return (
        bytes(
            [
                field_number << 3 | 2,
                *(group | 0x80 for group in length_groups[:-1]),
                length_groups[-1],
            ]
        )
        + value
    )


def piece_entry(piece: str, score: float, piece_type: int) -> bytes:
    return field(
        1,
        field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type]),
    )


def assert_matches_sentencepiece(
    spark, model_file: Path, texts: list[str | None]
) -> None:
    processor = SentencePieceProcessor(model_file=str(model_file))
    encoded_df = encode_pieces(make_documents(spark, texts), model_file=model_file)
    rows = collect_sorted_by_id(decode_pieces(encoded_df, model_file=model_file))
    expected = processor.encode([text or "" for text in texts], num_threads=1)
    assert [row.piece_ids for row in rows] == expected
    assert [row.decoded for row in rows] == [processor.decode(ids) for ids in expected]
    assert [row.round_trip for row in rows] == [
        row.decoded == (row.text or "") for row in rows
    ]


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def processor(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.mark.parametrize("variant", VARIANTS)
def test_ids_match_sentencepiece(spark, model_file, tmp_path, variant):
    patched_file = tmp_path / "changed.model"
    patched_file.write_bytes(model_file.read_bytes() + VARIANTS[variant])
    model = PieceModel.read(patched_file)
    processor = SentencePieceProcessor(model_file=str(patched_file))
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(model.pieces, k=12)).replace("▁", " ") for _ in range(1500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "  a   b ",
        " " * 70,
        "=" * 77 + "-" * 33,
        "𠀀\U0010ffff",
        "<s>",
        "a ▁ b▁",
    ]
    rows = collect_sorted_by_id(
        encode_pieces(make_documents(spark, texts), model_file=patched_file)
    )
    expected = processor.encode([text or "" for text in texts], num_threads=1)
    if model.merges:
        assert [row.piece_ids for row in rows] == expected
    else:
        # BPE scores are not meant to be summed, so segmentations can tie. Ours must score no lower than the library's.
        for row, ids in zip(rows, expected, strict=True):
            assert processor.decode(row.piece_ids) == processor.decode(ids)
            assert sum(model.scores[piece_id] for piece_id in row.piece_ids) >= sum(
                model.scores[piece_id] for piece_id in ids
            )


def test_encode_decode_round_trip(spark, processor):
    texts = [*EDGE_CASE_TEXTS, "  two leading", prose(1, 400_000), "▁"]
    decoded = collect_sorted_by_id(
        decode_pieces(encode_pieces(make_documents(spark, texts)))
    )
    assert [row.decoded for row in decoded] == [text or "" for text in texts[:-1]] + [
        " "
    ]
    assert [row.round_trip for row in decoded] == [True] * (len(texts) - 1) + [False]
    assert decoded[-2].piece_ids == processor.encode(texts[-2])


def test_decodes_null_special_and_invalid_ids(spark, processor):
    hello_ids = processor.encode("Hello")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    ids = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, 0],
        [*hello_ids, lead_byte_id],
        [None, -1, 10**6],
    ]
    rows = collect_sorted_by_id(
        decode_pieces(
            make_df(spark, list(enumerate(ids)), "doc_id long, piece_ids array<int>")
        )
    )
    assert [row.decoded for row in rows] == [
        "",
        "",
        *processor.decode(ids[2:5]),
        " ⁇ " * 3,
    ]


def test_handles_edge_case_tables(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(None, "a"), (1, None), (1, None)], DOCUMENT_SCHEMA), "n_pieces"
    )
    assert values(encode_pieces(docs), "doc_id", "n_pieces", "row") == [
        (None, 1, "extra"),
        *[(1, 0, "extra")] * 2,
    ]
    # Deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    assert values(decode_pieces(encode_pieces(invalid_utf8_df)), "decoded") == [("a�",)]
    assert decode_pieces(encode_pieces(make_documents(spark, []))).collect() == []


@pytest.mark.parametrize(
    ("rules", "variant"),
    [
        ("nmt_nfkc", "squeezed spaces"),
        ("nmt_nfkc", "as it is"),
        ("nfkc_cf", "no dummy prefix"),
    ],
)
def test_applies_normalization_rules(spark, model_file, tmp_path, rules, variant):
    patched_file = tmp_path / "rules.model"
    normalizer = SentencePieceNormalizer(rule_name=rules)
    patched_file.write_bytes(
        model_file.read_bytes()
        + normalizer.serialized_model_proto()
        + VARIANTS[variant]
    )
    # Characters that normalization expands, removes, maps to spaces or composes with adjacent characters.
    alphabet = "aeAE ßﬁ①㍿ﷺ¨ｶﾞＡ😀\x00\x01\t\n\u00a0\u200b\u3000\u0301\u0302\u0323\u1100\u1161\u11a8"
    rng = random.Random(2)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]
    assert_matches_sentencepiece(
        spark, patched_file, [*texts, *EDGE_CASE_TEXTS, "\x01", " ".join(texts)]
    )


def test_merges_consecutive_unknown_characters_without_byte_fallback(
    spark, model_file, tmp_path
):
    model = PieceModel.read(model_file)
    patched_file = tmp_path / "no_bytes.model"
    entries = zip(model.pieces, model.scores, model.kinds, strict=True)
    pieces = b"".join(
        piece_entry(*entry) for entry in entries if entry[2] != PieceType.BYTE
    )
    bpe_spec = field(2, b"\x18\x02")
    keep_whitespace_spec = field(3, b"\x20\x00")
    patched_file.write_bytes(pieces + bpe_spec + keep_whitespace_spec)
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("the 𠀀𠀁\n", k=rng.randrange(10))) for _ in range(500)
    ]
    assert_matches_sentencepiece(spark, patched_file, [*texts, *EDGE_CASE_TEXTS])


def test_rejects_model_with_user_defined_pieces(model_file, tmp_path):
    (tmp_path / "added.model").write_bytes(
        model_file.read_bytes() + piece_entry("<sep>", 0, PieceType.USER_DEFINED)
    )
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.read(tmp_path / "added.model")


@pytest.mark.sample
def test_matches_sentencepiece_on_sample_data(spark, data_dir, processor):
    rows = collect_sorted_by_id(
        queries.sentencepiece_ids(spark, str(data_dir / "sf0.001"))
    )
    assert [row.piece_ids for row in rows] == processor.encode(
        sample_texts(data_dir / "sf0.001"), num_threads=1
    )
