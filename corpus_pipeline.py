"""From raw documents to token ids of a training mix, in five stages.

Every stage takes ``(spark, docs, folder)`` and returns the documents it leaves, with the columns it
was given; the last returns token ids. NULL texts count as empty, repeated rows and ids do no harm, and an
empty table stays empty. Between stages the documents are written as Parquet, so a
stage never runs again because a later one lost an executor. A stage goes by ``docs`` alone;
``folder``, where the source tables lie, is there for stages that need another table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, language_id, line_dedup, simhash_dedup, source_mix
from starmart.llm.jobs import tokenizer_file
from starmart.llm.row_keys import with_own_keys
from starmart.session import fresh_dir
from starmart.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like one of the corpus's languages; texts without letters go."""
    model = language_id.learn_languages(docs)
    judged = docs.withColumn("__found", language_id.language_of(F.col("text"), model, docs))
    return judged.where(~F.col("__found.rejected")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that an earlier line matches."""
    changed = line_dedup.deduplicate_lines(docs)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id, and one only if ids repeat."""
    keyed, key = with_own_keys(docs, "doc_id")
    kept = simhash_dedup.near_duplicates(keyed, id_col=key).where("kept").select(F.col(key).alias("__kept"))
    return keyed.join(kept, F.col(key) == F.col("__kept"), "left_semi").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: each document as often as the mix takes it.

    A part of a document is rounded up or down by a number drawn from its id, and up as often as the
    part is large, so that long documents of a source of low weight keep their share.
    """
    mixed = source_mix.mix_sources(docs, into="__mix")
    drawn = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    copies = F.when(F.col("__mix.size") > 0, F.floor(F.col("__mix.taken") / F.col("__mix.size") + drawn)).otherwise(0).cast("int")
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies))).select(*docs.columns)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Id, source, token ids, their number and the digest of what they decode to, for every document of the mix."""
    coded = byte_bpe.encode_and_decode(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", "source", coded.alias("coded")).select("doc_id", "source", "coded.*").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_to_weights),
    ("byte-level BPE encoding and decoding", encode_to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``folder``, each over the written result
    of the one before."""
    path = fresh_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for place, (_, stage) in enumerate(STAGES):
        made = stage(spark, docs, folder)
        made.write.parquet(f"{path}/{place}")
        docs = spark.read.schema(made.schema).parquet(f"{path}/{place}")
    return docs
