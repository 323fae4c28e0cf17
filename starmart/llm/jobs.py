"""The corpus operators as jobs over a folder of tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    language_id,
    line_dedup,
    repeated_passages,
    secret_scan,
    simhash_dedup,
    source_mix,
    token_counts,
    url_filter,
    vector_codes,
    whitening,
)
from starmart.session import fresh_dir
from starmart.sources.tables import read_table

#: Kinds of secrets that the digest of :func:`secrets` covers.
DIGEST_KINDS = ("assign", "access", "hex")
#: Host and start of path, and what becomes of the URLs they fit.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
#: Documents are split in four by a checksum of their id; this remainder is never learned from.
HELD_OUT = 2


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of where they stand, and all spans."""
    found = secret_scan.scan_versions(read_table(spark, folder, "documents"), f"{fresh_dir(spark, 'secret-ledger')}/ledger")
    kind = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("bigint")
    digested = F.filter("spans", lambda s: s["kind"].isin(*DIGEST_KINDS))
    return found.select(
        "doc_id",
        *[kind(name).alias(f"n_{name}") for name in DIGEST_KINDS],
        F.sha2(secret_scan.listed_spans(digested), 256).alias("base_sha256"),
        secret_scan.listed_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label whose cosines reach 0.98."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32k piece model, and which exceed 4,096."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line matches."""
    return line_dedup.deduplicate_lines(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, by rule or else by the character models."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    mixed = source_mix.mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits at most."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the multilingual byte ranks and decoded again."""
    return byte_bpe.round_trip(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT, F.lit(False))
    model = language_id.learn_languages(docs.where(~held_out))
    judged = docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model, docs).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 main components of all, scaled to variance one; a row for each component."""
    made = whitening.whiten(read_table(spark, folder, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "along")
    rows = made.select("vec_id", "n", "deviation", "identity_error", each)
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "along.whitened", "along.explained", "identity_error")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """An 8-byte code for every embedding, with its error and that of all embeddings of its label."""
    made = vector_codes.compress(read_table(spark, folder, "embeddings"))
    index = lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))
    rows = made.select("vec_id", "label", F.array_join(F.transform("code", index), "").alias("code"), "error", F.sha2("codebooks", 256).alias("codebooks_sha256"))
    path = f"{fresh_dir(spark, 'vector-codes')}/rows"
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    labels = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = rows.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages of 200 bytes that occur anywhere else, and its digest."""
    made = repeated_passages.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return made.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
