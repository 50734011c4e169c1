"""SentencePiece encoding and decoding using shortest paths through a compiled transducer.

The model is compiled once and broadcast; its size depends only on the vocabulary.
BPE and unigram models are supported, with or without character rules and byte fallback, and produce the same
ids as SentencePiece. Models with user-defined pieces are rejected.
``model_file`` defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import to_list_array
from forecourt.llm.frames import as_bytes, with_arrow_columns
from forecourt.llm.piece_model import PieceModel
from forecourt.llm.piece_transducer import InverseTransducer, PieceTransducer

# The lattice uses about 100 bytes of memory per character in a block.
_BLOCK_BYTES = 1 << 19


def encode_pieces(
    docs: DataFrame, text: str = "text", model_file: str | Path | None = None
) -> DataFrame:
    """Add ``piece_ids``, their count ``n_pieces``, and ``round_trip`` (whether they decode back to the text).

    The round trip is lossless unless the model collapses spaces, rewrites characters or has no piece for a
    character, or the text contains the space marker U+2581.

    Invalid UTF-8 is replaced with U+FFFD before encoding. Null or empty texts produce no pieces, and long
    texts are not truncated. Rows are encoded independently, existing columns with the same names are
    overwritten, and empty input gives an empty result.
    """
    model = _load_model(model_file)
    encoder = PieceTransducer(model)
    decoder = InverseTransducer(model)

    def encode(column: pa.Array) -> dict:
        ids, offsets = encoder.encode(column)
        piece_ids = to_list_array(offsets, ids)
        round_trip = pc.equal(decoder.decode(piece_ids), column.fill_null(b""))
        return {
            "piece_ids": piece_ids,
            "n_pieces": np.diff(offsets),
            "round_trip": round_trip,
        }

    schema = "piece_ids array<int>, n_pieces long, round_trip boolean"
    return with_arrow_columns(
        docs,
        encode,
        schema,
        as_bytes(F.make_valid_utf8(text)),
        block_bytes=_BLOCK_BYTES,
    )


def decode_pieces(
    df: DataFrame, piece_ids: str = "piece_ids", model_file: str | Path | None = None
) -> DataFrame:
    """Decode each row's piece ids into a ``decoded`` column, overwriting any existing column of that name.

    Control ids are skipped, null or unknown ids decode to `` ⁇ ``, and invalid UTF-8 is replaced with
    U+FFFD. A null or empty array decodes to an empty string, and empty input gives an empty result.
    """
    decoder = InverseTransducer(_load_model(model_file))
    decoded = with_arrow_columns(
        df,
        lambda ids: {"decoded": decoder.decode(ids)},
        "decoded binary",
        F.col(piece_ids),
    )
    return decoded.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _load_model(model_file: str | Path | None) -> PieceModel:
    return PieceModel.read(
        model_file or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
