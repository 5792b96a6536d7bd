"""Encoding texts into SentencePiece ids, and decoding ids into texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.bpe import PieceCodec
from cohortspark.llm.schemas import with_column

SLICE_ROWS = 1000


@lru_cache(maxsize=1)
def _codec(content: bytes) -> PieceCodec:
    return PieceCodec(content)  # kept by a Python worker between its tasks


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def _encoded(codec: PieceCodec, texts: list[str]) -> pa.ListArray:
    codec.spaced.prepare(texts)
    ids = [codec.encode(text) for text in texts]
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _decoded(codec: PieceCodec, lists: pa.ListArray) -> Iterator[str]:
    """The texts of many id lists, whose pieces Arrow lays side by side."""
    written = pa.array(codec.written, pa.large_binary()).take(lists.values)
    _, offsets, data = written.buffers()
    at = np.frombuffer(offsets, np.int64)[lists.offsets.to_numpy()] if len(written) else np.zeros(len(lists) + 1, int)
    whole = data.to_pybytes() if data else b""
    return (whole[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(at[:-1], at[1:]))


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids``, the ids of the whole text, to every row of ``docs``; a null or empty text has none.

    Each distinct word of a task is a small lattice of the pieces that its substrings match.  One pass
    over the word's ends keeps, for each end, the piece that the merges would leave there.  ``model_file`` is a
    SentencePiece BPE model that keeps white space; it is read once by the calling process.
    """
    content = _read(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield pa.record_batch([*part.columns, _encoded(codec, texts)], [*part.schema.names, "piece_ids"])

    docs = docs.drop("piece_ids")
    return docs.mapInArrow(run, with_column(docs, "piece_ids", "array<int>"))


def decode_pieces(encoded: DataFrame, model_file: str, column: str = "decoded") -> DataFrame:
    """Add the text of ``piece_ids`` as ``column``; null ids give a null text."""
    content = _read(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = [None if not ids.is_valid else codec.decode(ids.values.to_pylist()) for ids in part.column("piece_ids")]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, column])

    encoded = encoded.drop(column)
    return encoded.mapInArrow(run, with_column(encoded, column, "string"))


def encode_and_check(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text and decode it again: ``doc_id, piece_ids, n_pieces, restored``.

    ``restored`` tells whether the ids give back exactly the text.  Only a text that itself holds U+2581, the
    model's sign for a space, comes back changed.  A null text counts as empty.
    """
    content = _read(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = part.column("text").to_pylist()
                lists = _encoded(codec, texts)
                restored = [text == given for text, given in zip(_decoded(codec, lists), texts)]
                yield pa.record_batch([part.column("doc_id"), lists, pa.array(restored, pa.bool_())], ["doc_id", "piece_ids", "restored"])

    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return docs.mapInArrow(run, "doc_id long, piece_ids array<int>, restored boolean").select(
        "doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), "restored")
