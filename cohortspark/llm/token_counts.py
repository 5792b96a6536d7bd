"""Token counts of whole texts, for budgets and truncation."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.bpe import ByteLevelCounter

SLICE_ROWS = 1000


@lru_cache(maxsize=1)
def _counter(content: str) -> ByteLevelCounter:
    return ByteLevelCounter(content)  # kept by a Python worker between its tasks


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every text and find where a budget of ``limit`` tokens ends.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer_file`` is a byte-level BPE file
    in the ``tokenizers`` JSON format, read once by the calling process.  Returns one row per input row: ``doc_id,
    n_bytes, n_tokens, over_limit, fitting_chars``, the last being how many characters from the start fit
    into the budget.  A null text counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(content)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = part.column(1).to_pylist()
                counter.spaced.prepare(texts)
                found = [counter.measure(text, limit) for text in texts]
                yield pa.record_batch([part.column(0), part.column(2), *(pa.array(c, pa.int64()) for c in zip(*found))],
                                      ["doc_id", "n_bytes", "n_tokens", "fitting_chars"])

    text = F.coalesce("text", F.lit(""))
    counted = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")
                          ).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, fitting_chars long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")
