"""Prepares a corpus of documents for language-model training, one stage after the other.

Documents without a recognisable language go, one document of each group of
near copies stays, documents that contain benchmark texts go, secrets are
masked, and what is left is encoded as pieces. Every stage is written to the
cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.llm import decontamination, language, secrets, segmentation, simhash
from ticklake.llm.common import saved, table

STAGES = [
    ("language", language.keep_identified),
    ("near copies", simhash.keep_first_copies),
    ("benchmark texts", decontamination.without_leaks),
    ("secrets", secrets.without_secrets),
    ("pieces", segmentation.encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of every document in ``sf_dir`` that all stages keep.

    Null and empty texts have no language, so they go at once; nulls in other
    columns don't matter. Repeated rows count as near copies. An empty table
    gives no rows.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
