"""Remove word passages that occurred earlier in a corpus.

Windows are hashed only at the positions of a difference cover. Any two equal
passages share such an anchor; from each anchor that occurs more than once the
search extends to all windows in its reach, which are then compared whole.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tenderlake.llm.prints import BLANK_SEPARATED, Words
from tenderlake.llm.repeats import repeated_symbols


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, BLANK_SEPARATED)
    return words.prints, words.bounds


def _without(text: bytes, removed: np.ndarray) -> tuple[int, int, str]:
    # Without an argument, bytes are split at the same blanks.
    kept = b" ".join(compress(text.split(), (~removed).tolist()))
    return len(removed), int(removed.sum()), sha256(kept).hexdigest()


def repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """What is left of each text once repeated passages are removed.

    ``docs`` has ``doc_id`` and ``text``. Words are what stands between blanks,
    unchanged. A word goes if ``length`` consecutive words that cover it also
    start earlier: in a document of smaller id, or before in the same document.
    So the first occurrence stays. Passages do not cross documents and are
    judged on the input. NULL texts have no words. Returns one row for each
    input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of the
    words that stay, joined by one space.
    """
    found = repeated_symbols(docs, _words, length, max(1, 2 * length // 3), True, _without)
    return docs.sparkSession.createDataFrame(
        found, "doc_id long, n_words long, n_removed long, kept_sha256 string", verifySchema=False
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 20-word passages that occurred earlier."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
