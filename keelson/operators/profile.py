"""Table profiling: missing values, schema reports, value frequencies and
label-split histograms.

Each profile is one aggregation pass (partial aggregation on the map side,
so skewed values collapse before the shuffle).  Windows appear only over
already aggregated rows, whose size is bounded by the number of distinct
values profiled, never by the number of input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def preview(df: DataFrame, rows: int = 5) -> None:
    """Print the schema and the first rows."""
    df.printSchema()
    df.show(rows, truncate=False)


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, nulls, rows) for every column, in one pass."""
    names = df.columns
    aggs = [F.count_if(_is_missing(df, n)).alias(f"m{i}") for i, n in enumerate(names)]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"m{i}").alias("nulls"))
                      for i, n in enumerate(names)])
    return (wide.select(F.inline(pairs), "rows")
            .select("column_name", "nulls", "rows"))


def column_profile(df: DataFrame, with_nulls: bool = False) -> DataFrame:
    """(column_name, position, data_type, rows, non_null[, nulls]) for any schema."""
    names = df.columns
    aggs = [F.count_if(~_is_missing(df, n)).alias(f"v{i}") for i, n in enumerate(names)]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    pairs = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(df.schema[n].dataType.simpleString()).alias("data_type"),
                 F.col(f"v{i}").alias("non_null"))
        for i, n in enumerate(names)])
    out = wide.select(F.inline(pairs), "rows").select(
        "column_name", "position", "data_type", "rows", "non_null")
    if with_nulls:
        out = out.withColumn("nulls", F.col("rows") - F.col("non_null"))
    return out


def stack_as_text(df: DataFrame, columns: dict[str, Column], extra: list[str] | None = None) -> DataFrame:
    """Turn named columns into (column_name, value) rows, values cast to text."""
    extra = extra or []
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), expr.cast("string").alias("value"))
                      for name, expr in columns.items()])
    return df.select(*extra, F.inline(pairs))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, rows, rank): frequency of each value, null its own group.

    rank is 1 for the most frequent value, ties by value ascending with null last.
    """
    stacked = stack_as_text(df, {c: F.col(c) for c in columns})
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc_nulls_last("value"))
    return counts.withColumn("rank", F.row_number().over(w))


def distinct_values(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """(column_name, value): distinct values of the given columns or expressions."""
    return stack_as_text(df, columns).distinct()


def category_by_label(df: DataFrame, features: dict[str, Column], label: str) -> DataFrame:
    """(feature, value, <label>, rows, share, positive_rate) per category and label.

    Rows with a null in a feature are left out of that feature only.  share is
    over the feature's non-null rows; positive_rate is the label-1 share of
    the value.
    """
    stacked = stack_as_text(df, features, extra=[label]).withColumnRenamed("column_name", "feature")
    stacked = stacked.where(F.col("value").isNotNull())
    cells = stacked.groupBy("feature", "value", label).agg(F.count(F.lit(1)).alias("rows"))
    by_feature = Window.partitionBy("feature")
    by_value = Window.partitionBy("feature", "value")
    return cells.select(
        "feature", "value", label, "rows",
        (F.col("rows") / F.sum("rows").over(by_feature)).alias("share"),
        (F.sum(F.when(F.col(label) == 1, F.col("rows")).otherwise(F.lit(0))).over(by_value)
         / F.sum("rows").over(by_value)).alias("positive_rate"),
    )


def _bin_expr(x: Column, lo: Column, width: Column, bins: int) -> Column:
    raw = F.floor((x - lo) / width).cast("int")
    return F.when(width == 0, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))


def histogram_by_label(df: DataFrame, column: str, label: str, bins: int = 20) -> DataFrame:
    """Equal-width bins with edges shared by both labels, as probability shares."""
    x = F.col(column)
    kept = df.where(x.isNotNull() & ~F.isnan(x)).select(x.alias("x"), F.col(label))
    stats = kept.agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                     F.count(F.lit(1)).alias("total"))
    stats = stats.select("lo", ((F.col("hi") - F.col("lo")) / F.lit(bins)).alias("width"), "total")
    # The statistics frame has exactly one row, so broadcasting it is bounded.
    binned = kept.crossJoin(F.broadcast(stats)).select(
        _bin_expr(F.col("x"), F.col("lo"), F.col("width"), bins).alias("bin"),
        F.col(label), "lo", "width", "total")
    cells = binned.groupBy("bin", label).agg(
        F.count(F.lit(1)).alias("rows"), F.first("lo").alias("lo"),
        F.first("width").alias("width"), F.first("total").alias("total"))
    lower = F.col("lo") + F.col("bin") * F.col("width")
    return cells.select("bin", label, lower.alias("lower"), (lower + F.col("width")).alias("upper"),
                        "rows", (F.col("rows") / F.col("total")).alias("share"))


def faceted_distribution(df: DataFrame, facet: str, column: str, label: str,
                         bins: int = 10, upper_cut: float | None = 300.0) -> DataFrame:
    """Per-facet equal-width histogram by label, edges computed per facet."""
    x = F.col(column)
    cond = x.isNotNull() & ~F.isnan(x)
    if upper_cut is not None:
        cond = cond & (x < F.lit(upper_cut))
    # Equal values are counted before any shuffle, as there may be only a few facets.
    kept = df.where(cond).groupBy(facet, x.alias("x"), label).agg(F.count("*").alias("rows"))
    stats = kept.groupBy(facet).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = stats.select(facet, "lo", ((F.col("hi") - F.col("lo")) / F.lit(bins)).alias("width"))
    # One row per facet value; Spark picks broadcast or shuffle from runtime size.
    binned = kept.join(stats, facet).select(
        facet, _bin_expr(F.col("x"), F.col("lo"), F.col("width"), bins).alias("bin"),
        F.col(label), "lo", "width", "rows")
    cells = binned.groupBy(facet, "bin", label).agg(
        F.sum("rows").alias("rows"), F.first("lo").alias("lo"), F.first("width").alias("width"))
    lower = F.col("lo") + F.col("bin") * F.col("width")
    return cells.select(facet, "bin", label, lower.alias("lower"),
                        (lower + F.col("width")).alias("upper"), "rows")


def quantiles_by_group(df: DataFrame, group: str, column: str,
                       probs=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (rank error at most n / accuracy), plus exact n."""
    x = F.col(column)
    kept = df.where(x.isNotNull() & ~F.isnan(x))
    q = kept.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(x, list(probs), accuracy).alias("q"))
    cols = [F.col("q")[i].alias(f"q{int(round(p * 100))}") for i, p in enumerate(probs)]
    out = q.select(group, "n", *cols)
    if len(probs) == 3:
        out = out.withColumn("iqr", F.col(f"q{int(round(probs[2] * 100))}") - F.col(f"q{int(round(probs[0] * 100))}"))
    return out


def rate_by_group(df: DataFrame, group: Column, label: str, group_name: str) -> DataFrame:
    """(group, passengers, survivors, rate) of a binary label per group value."""
    return (df.select(group.alias(group_name), F.col(label))
            .groupBy(group_name)
            .agg(F.count(F.lit(1)).alias("passengers"),
                 F.count_if(F.col(label) == 1).alias("survivors"))
            .withColumn("rate", F.col("survivors") / F.col("passengers")))
