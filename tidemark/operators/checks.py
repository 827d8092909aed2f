"""Row checks: name what is wrong with each row, and count failures per time bucket."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.buckets import time_bucket
from .metrics import quote
from .profile import check_time_column

#: Sums and differences of such amounts keep all nine decimals; larger amounts fail the query.
AMOUNT = "decimal(37,9)"


def with_failed_checks(df: DataFrame, checks: Mapping[str, Column], name: str = "failed_checks") -> DataFrame:
    """Add the names of the checks that a row fails, in order; a check that gives null fails."""
    failed = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(check)) for check, ok in checks.items()]
    return df.withColumn(name, F.array_compact(F.array(*failed)))


def count_failures(checked: DataFrame, time_column: str, freq: str, checks: Iterable[str],
                   name: str = "failed_checks") -> DataFrame:
    """``bucket_ts, check_name, n_rows, n_failed`` for every check and bucket with rows."""
    checks = list(checks)
    bucket = time_bucket(F.col(quote(time_column)), freq, check_time_column(checked, time_column)).alias("bucket_ts")
    wide = (checked.where(F.col(quote(time_column)).isNotNull()).select(bucket, name).groupBy("bucket_ts")
            .agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.array_contains(name, c)).alias(f"_f{i}") for i, c in enumerate(checks)]))
    each = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col("n_rows"), F.col(f"_f{i}").alias("n_failed")) for i, c in enumerate(checks)])
    return wide.select("bucket_ts", F.inline(each))


def transaction_checks() -> dict[str, Column]:
    """Whether a transaction agrees with its own inputs and outputs."""
    amount = lambda c: F.col(c).cast(AMOUNT)
    total = lambda c: F.aggregate(F.col(c), F.lit(0).cast(AMOUNT),
                                  lambda a, x: (a + F.coalesce(x["value"].cast(AMOUNT), F.lit(0).cast(AMOUNT))).cast(AMOUNT))
    adds_up = lambda count, value, parts: (F.col(count) == F.size(parts)) & (amount(value) == total(parts))
    rate = F.col("fee_rate")
    return {
        "size": F.col("virtual_size") > 0,
        "inputs": adds_up("input_count", "input_value", "inputs"),
        "outputs": adds_up("output_count", "output_value", "outputs"),
        "fee": amount("fee") == F.when(F.col("is_coinbase"), F.lit(0).cast(AMOUNT)).otherwise(amount("input_value") - amount("output_value")),
        "fee_rate": rate.isNull() | (~F.isnan(rate) & (F.abs(rate) != float("inf"))),
    }
