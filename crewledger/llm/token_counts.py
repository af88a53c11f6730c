"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from crewledger.llm.documents import prepare_texts
from crewledger.llm.encoding import Vocabulary, encoder_for


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``.

    Uses the ``tokenizers`` file at ``tokenizer_path`` without adding special tokens. Texts are sent
    to Python as Arrow batches and only the counts are returned, with no shuffle. The ``Encoder``
    rebalances batches by byte size and splits long texts at safe boundaries.

    A null or empty text has 0 bytes and 0 tokens. Duplicate rows are counted separately.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer_path)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(encoder_for(vocabulary).count(texts))

    return prepare_texts(docs).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        count_tokens_udf("text").alias("n_tokens"),
    )
