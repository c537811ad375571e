"""Token counts of whole texts, for length limits and budgets."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtally.llm.encoding import encoder
from hashtally.llm.tables import by_bytes

TOKEN_LIMIT = 2048


def token_count(text: Column, vocabulary: str) -> Column:
    """How many tokens the vocabulary file makes of a text, without added special tokens.

    Only the counts leave the Python workers, never the ids.  NULL counts as empty.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(vocabulary).encode
        return pd.Series([len(encode(text)) // 4 for text in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` of every row; other columns play no part.

    ``n_bytes`` counts UTF-8 bytes and ``over_limit`` marks texts of more than ``limit``
    tokens.  NULL texts count as empty; repeated rows and NULL ids are kept as they are.
    """
    by_bytes(docs.sparkSession)
    counted = docs.select(
        F.col(id_column),
        F.octet_length(F.coalesce(F.col(text_column), F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col(text_column), vocabulary).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
