"""Turns raw documents into sequences of tokens for training a language model.

The stages run in order, each on all that the one before it kept: toxic documents
go, one document of each group of near copies stays, personal data and the words
that reveal it are replaced, and the rest is packed into sequences. Every stage's
result is stored as Parquet in the folder that spark.checkpoint.dir names, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlines.llm import identifiers, packing, simhash, toxicity
from trendlines.llm.texts import read, tokenizer_file
from trendlines.session import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, by a model fitted on the labelled ones."""
    model = toxicity.fit(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return toxicity.keep_clean(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return simhash.drop_near_copies(docs, words=3, distance=3)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced and n_chars as the texts are now."""
    clean = identifiers.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens and their place in sequences of 2,048."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables and return the packed pieces with their tokens."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
