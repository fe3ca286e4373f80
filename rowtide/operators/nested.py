"""Nested data: flattening struct paths and turning arrays into child rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nested_fields(df: DataFrame, paths: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Select dotted struct ``paths`` as flat columns (output name to path)."""
    return df.select(*keep, *[F.col(p).alias(name) for name, p in paths.items()])


def count_elements(arr: Column) -> Column:
    """Number of elements, null when the array itself is null or missing."""
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def expand_array(df: DataFrame, array: Column | str, position: str = "pos", element: str = "value",
                 keep: Sequence[str] = (), one_based: bool = False) -> DataFrame:
    """One child row per element, with its place; a null or empty array gives one
    row with null place and element, so that no parent is lost."""
    arr = F.col(array) if isinstance(array, str) else array
    exploded = df.select(*keep, F.posexplode_outer(arr).alias("_p", element))
    place = (F.col("_p") + 1) if one_based else F.col("_p")
    return exploded.select(*keep, place.cast("int").alias(position), element)


def document_fields(df: DataFrame, document: str, paths: dict[str, tuple[str, str]],
                    keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns from JSON documents: output name to (JSON path, Spark type).

    A missing path, a null, invalid JSON or a value that does not convert
    gives null.
    """
    v = F.try_parse_json(F.col(document))
    return df.select(*keep, *[F.try_variant_get(v, path, dtype).alias(name)
                              for name, (path, dtype) in paths.items()])
