"""Per-column metric jobs: one metric family per job, per yearly or monthly bucket.

Approximate metrics read the mergeable sketches of the profile state;
exact ones are separate distributed plans, kept to check the sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.exact import exact_distinct, exact_quantiles, exact_top_items
from ..operators.metrics import TYPE_CLASSES, type_class
from ..operators.profile import profile_state
from ..operators.summarize import cardinality, frequent_items, quantiles, summarize
from .tables import load

NEWS_DISTINCT_COLUMNS = ("id", "by", "type", "title", "url", "score", "parent")
NEWS_ITEM_COLUMNS = ("by", "type", "url")
CHAIN_QUANTILE_COLUMNS = ("size", "fee", "fee_rate")
NEWS_INTEGER_COLUMNS = ("id", "score", "time", "parent", "descendants", "ranking")


def metric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, NaNs and infinities of every transaction column per year."""
    state = profile_state(load(spark, data_dir, "coin_transactions"), "block_timestamp", "Y")
    return state.select("bucket_ts", "column_name", "n", "n_null", "n_nan", "n_inf")


def metric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing values per type class of every item column per year."""
    state = profile_state(load(spark, data_dir, "news_items"), "timestamp", "Y")
    return state.select("bucket_ts", "column_name", *[f"n_{c}" for c in TYPE_CLASSES])


def metric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of finite values of numeric
    transaction columns per month."""
    chain = load(spark, data_dir, "coin_transactions")
    numeric = [f.name for f in chain.schema.fields if type_class(f.dataType) in ("integral", "fractional")]
    state = profile_state(chain, "block_timestamp", "M", columns=numeric)
    nf = F.col("n_finite")
    return state.select(
        "bucket_ts", "column_name", "n_finite",
        F.when(nf > 0, F.col("mean")).alias("mean"),
        F.when(nf >= 2, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (nf - 1))).alias("stddev"),
        F.when(nf > 0, F.col("min")).alias("min"),
        F.when(nf > 0, F.col("max")).alias("max"))


def metric_int_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 64-bit minimum and maximum of integer item columns per year."""
    state = profile_state(load(spark, data_dir, "news_items"), "timestamp", "Y",
                          columns=list(NEWS_INTEGER_COLUMNS))
    return state.select("bucket_ts", "column_name", "int_min", "int_max")


def metric_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles of finite size, fee and fee_rate per year."""
    return exact_quantiles(load(spark, data_dir, "coin_transactions"), "block_timestamp", "Y",
                           list(CHAIN_QUANTILE_COLUMNS))


def metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of finite size, fee and fee_rate per year, from sketches."""
    state = profile_state(load(spark, data_dir, "coin_transactions"), "block_timestamp", "Y",
                          columns=list(CHAIN_QUANTILE_COLUMNS), sketches=True)
    return quantiles(state).select("bucket_ts", "column_name", "q", "value")


def metric_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values of item columns per year, from sketches."""
    state = profile_state(load(spark, data_dir, "news_items"), "timestamp", "Y",
                          columns=list(NEWS_DISTINCT_COLUMNS), sketches=True)
    return cardinality(state).select("bucket_ts", "column_name", "distinct_est")


def metric_cardinality_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of item columns per year."""
    return exact_distinct(load(spark, data_dir, "news_items"), "timestamp", "Y",
                          list(NEWS_DISTINCT_COLUMNS))


def metric_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate most frequent authors, types and links per year, from sketches."""
    state = profile_state(load(spark, data_dir, "news_items"), "timestamp", "Y",
                          columns=list(NEWS_ITEM_COLUMNS), sketches=True)
    return frequent_items(state).select("bucket_ts", "column_name", "item", "est_count")


def metric_frequent_items_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent authors, types and links per year, exactly."""
    return exact_top_items(load(spark, data_dir, "news_items"), "timestamp", "Y",
                           list(NEWS_ITEM_COLUMNS), k=10)


def profile_state_with_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly item profile state with quantile, distinct and frequent-item sketches."""
    return profile_state(load(spark, data_dir, "news_items"), "timestamp", "Y", sketches=True)


def summarize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable yearly summaries of transaction state: moments, quartiles, distinct count."""
    state = profile_state(load(spark, data_dir, "coin_transactions"), "block_timestamp", "Y",
                          columns=["size", "fee", "fee_rate", "block_hash"], sketches=True)
    return summarize(state).select("bucket_ts", "column_name", "n", "n_null", "mean", "stddev",
                                   "p25", "p50", "p75", "distinct_est")


_YEAR = "timezone('UTC', CAST(make_date(year(timezone('UTC', {c})), 12, 31) AS TIMESTAMP))"
_NEWS_YEAR = _YEAR.format(c="timestamp")
_CHAIN_YEAR = _YEAR.format(c="block_timestamp")

METRIC_INT_RANGE_SQL = "\nUNION ALL\n".join(
    f"SELECT {_NEWS_YEAR} AS bucket_ts, '{c}' AS column_name, MIN({c})::BIGINT AS int_min, "
    f"MAX({c})::BIGINT AS int_max FROM news_items WHERE timestamp IS NOT NULL GROUP BY 1"
    for c in NEWS_INTEGER_COLUMNS)

METRIC_CARDINALITY_EXACT_SQL = "\nUNION ALL\n".join(
    f"SELECT {_NEWS_YEAR} AS bucket_ts, '{c}' AS column_name, COUNT(DISTINCT \"{c}\")::BIGINT AS n_distinct "
    f"FROM news_items WHERE timestamp IS NOT NULL GROUP BY 1"
    for c in NEWS_DISTINCT_COLUMNS)

METRIC_FREQUENT_ITEMS_EXACT_SQL = (
    "SELECT bucket_ts, column_name, rank::INTEGER AS rank, item, count FROM ("
    "SELECT bucket_ts, column_name, item, count, row_number() OVER ("
    "PARTITION BY bucket_ts, column_name ORDER BY count DESC, item ASC) AS rank FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT {_NEWS_YEAR} AS bucket_ts, '{c}' AS column_name, \"{c}\" AS item, COUNT(*)::BIGINT AS count "
        f"FROM news_items WHERE timestamp IS NOT NULL AND \"{c}\" IS NOT NULL GROUP BY 1, 3"
        for c in NEWS_ITEM_COLUMNS)
    + ")) WHERE rank <= 10")

METRIC_QUANTILES_EXACT_SQL = (
    "WITH v AS ("
    + "\nUNION ALL\n".join(
        f"SELECT {_CHAIN_YEAR} AS bucket_ts, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v "
        f"FROM coin_transactions WHERE block_timestamp IS NOT NULL AND {c} IS NOT NULL "
        f"AND isfinite(CAST({c} AS DOUBLE))"
        for c in CHAIN_QUANTILE_COLUMNS)
    + "), r AS (SELECT bucket_ts, column_name, v, "
    "COUNT(*) OVER (PARTITION BY bucket_ts, column_name ORDER BY v RANGE UNBOUNDED PRECEDING) AS cum, "
    "COUNT(*) OVER (PARTITION BY bucket_ts, column_name) AS total FROM v), "
    "q AS (SELECT unnest([0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]) AS q) "
    "SELECT bucket_ts, column_name, CAST(q.q AS DOUBLE) AS q, MIN(v) AS value FROM r, q "
    "WHERE cum >= CEIL(CAST(q.q AS DECIMAL(10,6)) * total) GROUP BY ALL")

METRIC_DISTRIBUTION_SQL = "\nUNION ALL\n".join(
    f"SELECT timezone('UTC', CAST(last_day(timezone('UTC', block_timestamp)) AS TIMESTAMP)) AS bucket_ts, "
    f"'{c}' AS column_name, COUNT(f)::BIGINT AS n_finite, AVG(f) AS mean, STDDEV_SAMP(f) AS stddev, "
    f"MIN(f) AS min, MAX(f) AS max FROM (SELECT block_timestamp, CASE WHEN isfinite(CAST({c} AS DOUBLE)) "
    f"THEN CAST({c} AS DOUBLE) END AS f FROM coin_transactions) GROUP BY 1"
    for c in ("size", "virtual_size", "version", "lock_time", "block_number", "input_count",
              "output_count", "input_value", "output_value", "fee", "fee_rate"))
