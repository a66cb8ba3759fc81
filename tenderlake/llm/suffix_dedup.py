"""Remove long byte strings that occur more than once in a corpus.

A suffix array would put equal strings next to each other, but a key and a
position for every suffix take 16 bytes of shuffle for each byte of text. Here
no suffix is ordered or ranked. Only the positions of a difference cover, the
anchors, are hashed with the bytes after them, and all that is asked of an
anchor is whether it occurs twice. Whole strings of ``length`` bytes are hashed
and compared only within reach of such anchors.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tenderlake.llm.prints import symbol_values
from tenderlake.llm.repeats import repeated_symbols

VALUES = symbol_values()


def _bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return VALUES[np.frombuffer(b"".join(texts), np.uint8)], np.cumsum([0, *map(len, texts)])


def _without(text: bytes, removed: np.ndarray) -> tuple[int, int, int, str]:
    kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
    runs = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
    return len(text), len(text) - len(kept), runs, sha256(kept).hexdigest()


def repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """What is left of each text once every repeated string is removed.

    ``docs`` has ``doc_id`` and ``text``. A byte goes if a string of ``length``
    bytes that covers it starts at any other place in the corpus too, in the
    same document or another; strings do not cross documents and are judged on
    the input. NULL texts count as empty. Returns one row for each input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_sha256`` of the bytes that stay.
    """
    found = repeated_symbols(docs, _bytes, length, max(1, 2 * length // 3), False, _without)
    return docs.sparkSession.createDataFrame(
        found, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", verifySchema=False
    )


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once."""
    return repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
