"""A bounded sample of labelled documents to fit a model on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtally.llm.tables import drawn


def fold(id_column: str, folds: int) -> Column:
    """The document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_column: str = "doc_id",
                    text_column: str = "text") -> pd.DataFrame:
    """``text, label`` of at most ``rows`` labelled documents, drawn by the hash of their ids.

    Ids and labels are drawn first, so only the drawn texts move.  Rows without an id, a
    label or a text can't be drawn.
    """
    known = labels.select(F.col(id_column), F.col(label).cast("int").alias("label")).dropna()
    # The limit bounds this broadcast.
    some = drawn(known, id_column, rows, known.count()).orderBy(F.xxhash64(id_column), id_column, "label").limit(rows)
    texts = docs.select(id_column, F.col(text_column).alias("text")).dropna()
    return texts.join(F.broadcast(some), id_column).toPandas().sort_values([id_column, "text"])[["text", "label"]]
