"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from hexcast.llm.frames import text_or_empty
from hexcast.llm.tokenizer import SharedTokenizer


def count_tokens(
    docs: DataFrame, tokenizer: SharedTokenizer, *, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns for each full text, in a single pass without a shuffle.

    BOS and EOS tokens are not counted, and special tokens within a text follow the tokenizer library's default
    handling. Tasks rebatch rows by byte size and split texts at safe boundaries, so counts are exact even for very
    long texts. Only the counts are returned from Python. Both columns are 0 for null and empty texts.
    """

    @arrow_udf("long")
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(tokenizer.encoder().lengths(texts))

    text = text_or_empty(text_col)
    return docs.withColumns(
        {
            "n_bytes": octet_length(text).cast("long"),
            "n_tokens": count_batch_tokens(text),
        }
    )
