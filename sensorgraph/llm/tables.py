"""Intermediate tables in the cluster's shared folder, and column names that clash with nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorgraph.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back from there.

    Later steps then start from files that every executor sees: a lost executor costs its own
    tasks, not a new run of everything before.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
