"""Parquet table access and de-duplication of repeated rows.

Every table is read with ``spark.read.parquet`` so projections and filters
reach the scan.  Exported tables may hold exact repeats of a row; when the
key identifies the row, de-duplicating on the key alone is enough and is
cheaper than comparing every column (a hash aggregate with map-side
combine, so a key repeated a million times collapses before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.session import fresh_path


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def distinct_by_key(df: DataFrame, keys: str | list[str], copies: bool = True) -> DataFrame:
    """Keep one row per key.

    When rows equal in the key are whole copies (the tables promise this),
    ``distinct()`` gives the same rows and plans as a hash aggregate on the
    row with map-side combine.  ``dropDuplicates(keys)`` would carry the other
    columns in ``first()`` buffers, which for text columns forces a sort-based
    aggregate -- a full sort of the table at scale.
    """
    if isinstance(keys, str):
        keys = [keys]
    return df.distinct() if copies else df.dropDuplicates(keys)


# Columns the feature recipes read (ticket and cabin are not model inputs).
FEATURE_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sib_sp", "par_ch", "fare", "embarked"]


def passengers(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None,
               key: str = "passenger_id") -> DataFrame:
    """A passenger table with repeated exports collapsed to one row per key.

    With ``columns``, only those (and the key) are read: rows equal in the key
    are copies, so de-duplicating the projection gives the same passengers,
    and the scan reads just those columns.
    """
    df = read_table(spark, folder, name)
    if columns is not None:
        wanted = [key] + [c for c in columns if c != key and c in df.columns]
        df = df.select(*wanted)
    return distinct_by_key(df, key)


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written to a new folder of the shared work dir and read back, so that it is computed once."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
