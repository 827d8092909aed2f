"""Per-column metrics of a profile, chosen by the column's declared type.

A profile holds, for every profiled column, a *state*: counts, moments and
sketches that can be merged with the state of another part of the data.
This module builds the aggregate expressions that compute that state from
rows, the expressions that merge states, and the schema they share.

Type classes (by declared Spark type):

======================  ==========  =============================================
class                   types       metrics
======================  ==========  =============================================
integral                byte..long  counts, moments, exact integer range, sketches
fractional              float, double, decimal (as double)  counts, NaN/inf, moments, quantiles, distinct
boolean                 boolean     counts, distinct, frequent items
string                  string      counts, distinct, frequent items
other                   time, nested, binary  counts only
======================  ==========  =============================================
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sketch sizes.  They are fixed so that states written by different runs
# always merge.
KLL_K = 400            # quantile sketch size; normalized rank error ~0.7 %
HLL_LG_K = 12          # distinct-count sketch, 2^12 registers, ~1.6 % error
TOP_ITEMS_TRACKED = 1024  # frequent-items map size; count error <= 3.5/1024 of n
TOP_ITEMS_LISTED = 128    # items listed by a summary

INTEGRAL, FRACTIONAL, BOOLEAN, STRING, OTHER = "integral", "fractional", "boolean", "string", "other"
TYPE_CLASSES = (INTEGRAL, FRACTIONAL, BOOLEAN, STRING, OTHER)


def type_class(data_type: T.DataType) -> str:
    """Type class of a declared Spark type."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return INTEGRAL
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return FRACTIONAL
    if isinstance(data_type, T.BooleanType):
        return BOOLEAN
    if isinstance(data_type, T.StringType):
        return STRING
    return OTHER


def is_float(data_type: T.DataType) -> bool:
    """Types that can hold NaN and infinities."""
    return isinstance(data_type, (T.FloatType, T.DoubleType))


def is_numeric(data_type: T.DataType) -> bool:
    return type_class(data_type) in (INTEGRAL, FRACTIONAL)


def quote(name: str) -> str:
    """Backtick-quote a column name for use in SQL text."""
    return "`" + name.replace("`", "``") + "`"


KEY_COLUMNS = ("freq", "bucket_ts", "segment_name", "segment_key")
STATE_KEY = KEY_COLUMNS + ("column_name",)

# The frequent-items state is a struct produced by approx_top_k_accumulate on
# string items.
TOP_ITEMS_TYPE = T.StructType([
    T.StructField("sketch", T.BinaryType(), False),
    T.StructField("maxItemsTracked", T.IntegerType(), False),
    T.StructField("itemDataType", T.StringType(), True),
    T.StructField("itemDataTypeDDL", T.StringType(), False),
])

METRIC_FIELDS = [
    T.StructField("n", T.LongType()),
    T.StructField("n_null", T.LongType()),
    T.StructField("n_nan", T.LongType()),
    T.StructField("n_inf", T.LongType()),
    T.StructField("n_integral", T.LongType()),
    T.StructField("n_fractional", T.LongType()),
    T.StructField("n_boolean", T.LongType()),
    T.StructField("n_string", T.LongType()),
    T.StructField("n_other", T.LongType()),
    T.StructField("n_finite", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("m2", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("int_min", T.LongType()),
    T.StructField("int_max", T.LongType()),
    T.StructField("kll", T.BinaryType()),
    T.StructField("hll", T.BinaryType()),
    T.StructField("top_items", TOP_ITEMS_TYPE),
]
#: The metrics that are sketches: quantiles, distinct values, frequent items.
SKETCHES = ("kll", "hll", "top_items")
METRIC_NAMES = [f.name for f in METRIC_FIELDS]

STATE_SCHEMA = T.StructType([
    T.StructField("freq", T.StringType()),
    T.StructField("bucket_ts", T.TimestampType()),
    T.StructField("segment_name", T.StringType()),
    T.StructField("segment_key", T.ArrayType(T.StringType())),
    T.StructField("column_name", T.StringType()),
    *METRIC_FIELDS,
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])


@dataclass(frozen=True)
class ColumnPlan:
    """How one input column is profiled: its position, name and type."""

    index: int
    name: str
    data_type: T.DataType

    @property
    def cls(self) -> str:
        return type_class(self.data_type)

    def agg_name(self, metric: str) -> str:
        return f"_c{self.index}_{metric}"


def finite_double(col: Column, data_type: T.DataType) -> Column:
    """The value as double when it is a finite number, else null."""
    d = col.cast("double")
    if is_float(data_type):
        return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), d)
    return d


def _distinct_input(col: Column, data_type: T.DataType) -> Column | None:
    """The value in a form the distinct-count sketch accepts, or None.

    Strings get a prefix because the sketch skips the empty string; doubles
    add 0.0 so that -0.0 and 0.0 count as one value.
    """
    cls = type_class(data_type)
    if cls == INTEGRAL:
        return col.cast("long")
    if cls == STRING:
        return F.concat(F.lit("v"), col)
    if cls == BOOLEAN:
        return col.cast("long")
    if is_float(data_type):
        return F.concat(F.lit("v"), (col.cast("double") + F.lit(0.0)).cast("string"))
    if isinstance(data_type, T.DecimalType):
        return F.concat(F.lit("v"), col.cast("string"))
    if isinstance(data_type, T.DateType):
        return F.unix_date(col).cast("long")
    if isinstance(data_type, T.TimestampType):
        return F.unix_micros(col)
    return None


def row_aggregates(plan: ColumnPlan, sketches: Collection[str]) -> list[Column]:
    """Aggregate expressions over raw rows for one column."""
    c = F.col(quote(plan.name))
    dt = plan.data_type
    out = [F.count(c).alias(plan.agg_name("non_null"))]
    if is_float(dt):
        out.append(F.count_if(F.isnan(c)).alias(plan.agg_name("n_nan")))
        out.append(F.count_if(F.abs(c) == F.lit(float("inf"))).alias(plan.agg_name("n_inf")))
    if is_numeric(dt):
        f = finite_double(c, dt)
        out += [
            F.count(f).alias(plan.agg_name("n_finite")),
            F.avg(f).alias(plan.agg_name("mean")),
            F.var_pop(f).alias(plan.agg_name("var_pop")),
            F.min(f).alias(plan.agg_name("min")),
            F.max(f).alias(plan.agg_name("max")),
        ]
    if plan.cls == INTEGRAL:
        out += [F.min(c).cast("long").alias(plan.agg_name("int_min")),
                F.max(c).cast("long").alias(plan.agg_name("int_max"))]
    if "kll" in sketches and is_numeric(dt):
        out.append(F.call_function("kll_sketch_agg_double", finite_double(c, dt), F.lit(KLL_K))
                   .alias(plan.agg_name("kll")))
    hin = _distinct_input(c, dt) if "hll" in sketches else None
    if hin is not None:
        out.append(F.hll_sketch_agg(hin, HLL_LG_K).alias(plan.agg_name("hll")))
    if "top_items" in sketches:
        q = quote(plan.name)
        if plan.cls in (INTEGRAL, BOOLEAN, STRING):
            top = F.expr(f"approx_top_k_accumulate(CAST({q} AS STRING), {TOP_ITEMS_TRACKED}) "
                         f"FILTER (WHERE {q} IS NOT NULL)")
        else:
            # An empty state keeps every column mergeable.
            top = F.expr(f"approx_top_k_accumulate(CAST(NULL AS STRING), {TOP_ITEMS_TRACKED}) "
                         f"FILTER (WHERE FALSE)")
        out.append(top.alias(plan.agg_name("top_items")))
    return out


def state_struct(plan: ColumnPlan, n: Column, sketches: Collection[str]) -> Column:
    """One column's state, read from the aggregated row, as a struct."""

    def agg(metric: str) -> Column:
        return F.col(plan.agg_name(metric))

    dt = plan.data_type
    zero = F.lit(0).cast("long")
    n_null = n - agg("non_null")
    n_nan = agg("n_nan") if is_float(dt) else zero
    n_inf = agg("n_inf") if is_float(dt) else zero
    present = n - n_null - n_nan
    fields = {
        "column_name": F.lit(plan.name),
        "n": n,
        "n_null": n_null,
        "n_nan": n_nan,
        "n_inf": n_inf,
    }
    for cls in TYPE_CLASSES:
        fields[f"n_{cls}"] = present if plan.cls == cls else zero
    if is_numeric(dt):
        nf = agg("n_finite")
        fields.update({
            "n_finite": nf,
            "mean": agg("mean"),
            "m2": agg("var_pop") * nf,
            "min": agg("min"),
            "max": agg("max"),
        })
    else:
        fields.update({"n_finite": zero, "mean": F.lit(None), "m2": F.lit(None),
                       "min": F.lit(None), "max": F.lit(None)})
    if plan.cls == INTEGRAL:
        fields.update({"int_min": agg("int_min"), "int_max": agg("int_max")})
    else:
        fields.update({"int_min": F.lit(None), "int_max": F.lit(None)})
    fields["kll"] = agg("kll") if "kll" in sketches and is_numeric(dt) else F.lit(None)
    fields["hll"] = (agg("hll") if "hll" in sketches and _distinct_input(F.lit(None), dt) is not None
                     else F.lit(None))
    fields["top_items"] = agg("top_items") if "top_items" in sketches else F.lit(None)
    types = {f.name: f.dataType for f in METRIC_FIELDS}
    return F.struct(
        fields["column_name"].cast("string").alias("column_name"),
        *[fields[name].cast(types[name]).alias(name) for name in METRIC_NAMES],
    )


@lru_cache(maxsize=1)
def _empty_top_items() -> Row:
    """The frequent-items state of no items, which Spark can only make by aggregating."""
    return SparkSession.active().range(1).select(F.expr(
        f"approx_top_k_accumulate(CAST(NULL AS STRING), {TOP_ITEMS_TRACKED}) FILTER (WHERE FALSE)")).first()[0]


def _no_top_items() -> Column:
    row = _empty_top_items()
    return F.struct(*[F.lit(bytes(row[f.name]) if isinstance(row[f.name], bytearray) else row[f.name])
                      .cast(f.dataType).alias(f.name) for f in TOP_ITEMS_TYPE])


def without_sketches(state: DataFrame) -> DataFrame:
    """Note in the schema that a state holds no sketches, so that merging it needn't look for any."""
    return state.withMetadata("kll", {"absent": True})


def merged_metrics(sketches: bool) -> list[Column]:
    """Aggregates that merge states of one key into one state.

    Expects a column ``_pooled_mean`` holding the finite-value mean over all
    states of the key (see :func:`tidemark.operators.merge.merge_states`);
    second moments are pooled around it (Chan, Golub and LeVeque, 1983).
    """
    nf = F.col("n_finite")
    dev = F.col("mean") - F.col("_pooled_mean")
    out = [F.sum(c).cast("long").alias(c) for c in (
        "n", "n_null", "n_nan", "n_inf", "n_integral", "n_fractional",
        "n_boolean", "n_string", "n_other", "n_finite")]
    out += [
        F.first("_pooled_mean", ignorenulls=True).alias("mean"),
        F.sum(F.when(nf > 0, F.col("m2") + nf * dev * dev)).alias("m2"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.min("int_min").alias("int_min"),
        F.max("int_max").alias("int_max"),
    ]
    if sketches:
        out += [
            F.expr("CASE WHEN count(kll) > 0 THEN kll_merge_agg_double(kll) FILTER (WHERE kll IS NOT NULL) END")
            .alias("kll"),
            F.expr("CASE WHEN count(hll) > 0 THEN hll_union_agg(hll) FILTER (WHERE hll IS NOT NULL) END")
            .alias("hll"),
            F.when(F.count("top_items") > 0, F.call_function(
                "approx_top_k_combine", F.coalesce(F.col("top_items"), _no_top_items()))).alias("top_items"),
        ]
    else:
        out += [F.lit(None).cast(f.dataType).alias(f.name) for f in METRIC_FIELDS if f.name in ("kll", "hll", "top_items")]
    out.append(F.first("metadata", ignorenulls=True).alias("metadata"))
    return out
