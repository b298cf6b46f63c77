"""Running a Python function over whole texts, in bounded slices of Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts handed to a function at once; bounds the memory of a Python worker.
SLICE_ROWS = 1000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_texts(docs: DataFrame, start: Callable[[], Callable[[list[str]], list]],
              fields: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the columns that a function makes of its text.

    ``start`` runs once per task and returns the function, which takes a list
    of texts and returns one list or Arrow array for each column in ``fields``
    (a DDL string). A null text is passed as an empty one.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"{id_col} {source.schema['id'].dataType.simpleString()}, {fields}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                made = apply(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(x if isinstance(x, pa.Array) else pa.array(x) for x in made)],
                    names=[str(i) for i in range(len(made) + 1)])

    # Arrow results are matched by name, so plain numbers stand in for the columns' names.
    numbered = ", ".join(f"`{i}` {f.dataType.simpleString()}"
                         for i, f in enumerate(_fields(docs.sparkSession, schema)))
    names = [f.name for f in _fields(docs.sparkSession, schema)]
    return source.mapInArrow(run, numbered).toDF(*names)


def _fields(spark: SparkSession, ddl: str):
    from pyspark.sql.types import StructType
    return StructType.fromDDL(ddl).fields
