"""Token counts of whole texts under a SentencePiece model.

Texts arrive in Arrow batches and only counts go back. Each text is cut at
single spaces between other characters. No piece of the model continues past
such a space, so the counts of the parts add up to the count of the text.
Parts that a worker has met before are not encoded again; new ones are
encoded in batches of about equal size.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import by_size, table

#: The model writes a space as this mark, so a mark in a text joins the spaces beside it.
MARK = "▁"
SINGLE_SPACE = re.compile(f"(?<=[^ {MARK}]) (?=[^ {MARK}])")
BATCH_CHARS = 1 << 20
MEMO_PARTS = 300_000


def parts(text: str) -> list[str]:
    """``text`` cut at every single space that stands between other characters."""
    if "  " in text or text[:1] == " " or text[-1:] == " " or MARK in text:
        return SINGLE_SPACE.split(text)
    return text.split(" ")


def splits_at_spaces(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece of ``model`` has a space mark after another character."""
    return not any(re.search(f"[^{MARK}]{MARK}", model.id_to_piece(i)) for i in range(model.get_piece_size()))


@lru_cache(maxsize=2)
def _counter(path: str):
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    cut = parts if splits_at_spaces(model) else lambda text: [text]
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        if len(known) > MEMO_PARTS:
            known.clear()
        cuts = [cut(t) for t in texts]
        new = {p for c in cuts for p in c if p not in known}
        for group in by_size(new, BATCH_CHARS):
            known.update(zip(group, map(len, model.encode(group, num_threads=1)), strict=True))
        return [sum(map(known.__getitem__, c)) for c in cuts]

    return count


def count_tokens(text: Column, model_file: str) -> Column:
    """Number of tokens of each text, without begin or end tokens; null counts as empty."""

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        count = _counter(model_file)
        found: list[int] = []
        for group in by_size((t.as_py() or "" for t in texts), BATCH_CHARS):
            found += count(group)
        return pa.array(found, pa.int64())

    return counts(text)


def document_token_counts(
    spark: SparkSession, root: str, model_file: str | None = None, limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    A null text counts as empty (0 bytes, 0 tokens). Repeated rows give
    repeated results. The model defaults to ``piece_bpe_32k.model`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, root, "documents")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), model_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
