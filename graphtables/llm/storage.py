"""Reading documents by fixed internal names and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import keep

__all__ = ["keep", "texts"]


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``; a null text reads as empty.

    Every operator starts from this selection, so further columns of the input, whatever their
    names, can neither clash with working columns nor be read from storage for nothing.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
