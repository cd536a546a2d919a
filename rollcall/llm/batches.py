"""How much text reaches Python at a time, and columns that only pass through."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_BYTES = "2m"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session from now on hands texts to Python by bytes, not by rows,
    in every later job, too.

    By default a batch holds 10,000 rows however long they are, and a task needs
    several times the memory of its batch.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with all but the used columns renamed, so that none clashes with a name that
    an operator adds; and the name that each column has now."""
    names = {c: c if c in used else f"_kept{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names
