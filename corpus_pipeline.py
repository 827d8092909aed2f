"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the next one's
documents; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import linededup, mixing, quality, queries, simhash
from tidemark.llm.stored import stored


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The documents' columns with a new text and its length."""
    new = {"text": F.col(text)} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in columns else {})
    return docs.withColumns(new).select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their bad lines."""
    kept = quality.assess(docs).where("kept")
    return _with_text(kept, "clean_text", docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; those with nothing else go."""
    found = linededup.dedup_lines(docs).where((F.col("n_removed") == 0) | (F.btrim("text", F.lit(quality.SPACES)) != ""))
    return _with_text(found, "text", docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies, the first as stored.  Rows are numbered, so ids may be null or repeated."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*docs.columns).alias("_doc")), "numbered")
    classes = simhash.near_duplicates(rows.select("_row", F.col("_doc.text").alias("text")), shingle=3, radius=3, id_col="_row")
    first = classes.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").select("_doc.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    sizes = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    plan = mixing.plan_mix(sizes, queries.WEIGHTS, queries.SHARE, queries.MOST)
    taken = mixing.with_copies(docs, plan).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 4096 tokens."""
    return queries.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder before the next."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
