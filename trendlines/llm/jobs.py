"""Jobs over whole tables of documents and vectors, each a function of (spark, folder).

``folder`` holds the tables as parquet (``documents.parquet`` and so on). Each
job applies one operator with its production settings and returns one row per
document, piece or match with compact columns, such as digests of spans or ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlines.llm import (byte_bpe, credentials, identifiers, importance, licenses, minhash, packing,
                            posting_lists, simhash, token_counts, toxicity, vector_search)
from trendlines.llm.texts import read, tokenizer_file


def byte_bpe_roundtrip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every text with a multilingual byte vocabulary and decode it again.

    Returns doc_id, n_tokens and the SHA-256 of the ids and of the decoded bytes.
    """
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    decoded = byte_bpe.decode(byte_bpe.encode(read(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          byte_bpe.ids_digest("ids").alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds a window of 2,048 tokens."""
    return token_counts.count_tokens(read(spark, folder, "documents"),
                                     tokenizer_file("word_bpe_49k.json", tokenizers), limit=2048)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every text and the smallest doc_id among its near copies."""
    groups = simhash.near_copy_groups(read(spark, folder, "documents"), words=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every document's pieces in sequences of 2,048 tokens, with the checksum of their ids."""
    packed = packing.pack_documents(read(spark, folder, "documents"),
                                    tokenizer_file("byte_bpe_50k.json", tokenizers), capacity=2048, end_id=0)
    return packed.drop("ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each text is toxic, from a model fitted on four fifths of the labels.

    The other fifth, by a checksum of the id, is held out to measure the scores.
    """
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, read(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("t"))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("t.score").alias("score"),
                         (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                         F.size("t.passages").alias("n_passages"))


def _listed(kinds: dict[str, str]) -> Column:
    """Spans of several kinds as kind:start:end, in the order of the kinds, joined by commas."""
    def named(kind: str, spans: str) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    return F.array_join(F.concat(*[named(*x) for x in kinds.items()]), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers in every text, by kind, and the words that give them away."""
    found = identifiers.scan(read(spark, folder, "documents"))
    kinds = {k: k for k in identifiers.KINDS}
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds], F.size("terms").cast("long").alias("n_term"),
                        F.sha2(_listed(kinds), 256).alias("base_sha256"), _listed(kinds | {"term": "terms"}).alias("spans"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every text names or grants."""
    return licenses.scan(read(spark, folder, "documents"))


def found_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every text: well-known forms and literals assigned to sensitive names."""
    found = credentials.scan(read(spark, folder, "documents"))
    forms = [kind for kind, *_ in credentials.FORMS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[of(kind) for kind in [*forms, "literal"]],
                        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(forms))), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return vector_search.top_products(read(spark, folder, "embeddings"), "vec_id % 100 = 0", k=10, scale=1024)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprint of every text and of its mix with the next document."""
    return (minhash.compare_with_next(read(spark, folder, "documents"))
            .withColumnRenamed("edited", "edited_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Twentieth of the documents drawn by their likeness to the texts of ``benchmark``."""
    return importance.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=5, least_words=20, seed=42)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one, nearly always the true ones."""
    return posting_lists.nearest(read(spark, folder, "embeddings"), "vec_id % 100 = 0", k=10)
