"""Places of pattern matches in texts, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"


def located(text: Column, pattern: Column | str) -> Column:
    """All leftmost non-overlapping matches as an array of (start, end, value).

    Places count code points from 0, the end exclusive. A match must not be
    empty. The texts between the matches give their distances.
    """
    expression = F.lit(pattern) if isinstance(pattern, str) else pattern
    steps = F.arrays_zip(F.split(text, expression, F.lit(-1)).alias("gap"),
                         F.regexp_extract_all(text, expression, F.lit(0)).alias("value"))

    def add(seen: Column, step: Column) -> Column:
        start = seen["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        return F.struct(end.alias("at"),
                        F.concat(seen["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value")))).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    # The last gap has no match behind it.
    return F.aggregate(F.filter(steps, lambda s: s["value"].isNotNull()), first, add, lambda seen: seen["spans"])


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Two hashes, key_a and key_b, that stand for a row's id and text in joins.

    Rows equal in both are interchangeable, and nulls have a key like any value.
    """
    return [F.xxhash64(id_col, text_col).alias("key_a"), F.xxhash64(F.lit(1), text_col, id_col).alias("key_b")]
