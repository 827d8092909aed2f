"""The operators over the tables of a data folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import linededup, mixing, packing, phrases, pii, quality, secretscan, shards, simhash, tokenfile, topk, toxicity
from tidemark.llm.stored import stored
from tidemark.session import run_folder

WEIGHTS, SHARE, MOST = (3, 1, 2), 1.5, 2
SEQUENCE_TOKENS, PACK_END_ID, FILE_END_ID = 4096, 1, 2


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    every = F.transform(spans, lambda x: x["kind"])
    return [(F.size(every) - F.size(F.array_remove(every, k))).cast("long").alias(f"n_{k}") for k in kinds]


def _ordered(spans: Column, *keys) -> Column:
    """Spans in the order of the given keys of each."""
    keyed = F.transform(spans, lambda x: F.struct(*(k(x) for k in keys), x.alias("span")))
    return F.transform(F.sort_array(keyed), lambda x: x["span"])


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as one file of token ids, read back: place, length and checksum of each."""
    path = run_folder(spark, "token-file")
    tokenfile.write_token_file(documents(spark, data_dir), path, tokenizer_file(), FILE_END_ID)
    return tokenfile.read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document, by fingerprints of three-word shingles."""
    found = simhash.near_duplicates(documents(spark, data_dir), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    place = lambda x: F.array_position(F.array(*map(F.lit, pii.KINDS)), x["kind"]).alias("kind_place")
    every = _ordered(F.concat("plain", "disguised"), place, lambda x: x["start"].alias("start"))
    return pii.personal_data(documents(spark, data_dir)).select(
        "doc_id", *_counts("plain", pii.KINDS), F.sha2(_joined(F.col("plain")), 256).alias("base_sha256"), _joined(every).alias("spans"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with near equal bytes in all 40; equal texts stay together."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    items = documents(spark, data_dir).select(
        "doc_id", size.alias("bytes"), mixing.word_count(F.col("text")).alias("tokens"),
        F.xxhash64("text").alias("group_key"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shards.assign_shards(items, shards=40).select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return pack(documents(spark, data_dir))


def pack(docs: DataFrame) -> DataFrame:
    pieces = packing.cut_documents(docs, tokenizer_file(), PACK_END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix in which sources weigh 3, 1, 2 and so on."""
    sizes = stored(documents(spark, data_dir).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    mixed = mixing.with_copies(sizes, mixing.plan_mix(sizes, WEIGHTS, SHARE, MOST))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return topk.top_k(vectors, F.col("vec_id") % 50 == 0, k=5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return linededup.dedup_lines(documents(spark, data_dir)).select("doc_id", "text", "n_removed")


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.assess(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    place = lambda x: F.array_position(F.array(*map(F.lit, (*secretscan.KINDS, "learned"))), x["kind"]).alias("kind_place")
    every = _ordered(F.concat("found", "learned"), lambda x: x["start"].alias("start"), place)
    return secretscan.scan_secrets(documents(spark, data_dir)).select(
        "doc_id", *_counts("found", secretscan.KINDS), F.sha2(_joined(F.col("found")), 256).alias("base_sha256"), _joined(every).alias("spans"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four documents in five; the fifth is for checking."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most cohesive phrases of each language."""
    return phrases.collocations(documents(spark, data_dir))
