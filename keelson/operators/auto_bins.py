"""Histograms whose number of bins follows from the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.ranks import running_totals


def _at_rank(rank: Column) -> Column:
    """The value at a rank counted from 0, between two neighbours by linear interpolation."""
    value = lambda k: F.max(F.when((F.col("rows_below") <= k) & (k < F.col("rows_below") + F.col("rows")), F.col("value")))
    low = value(F.floor(rank))
    return low + (value(F.ceil(rank)) - low) * F.first(rank - F.floor(rank))


def bin_counts(counts: DataFrame) -> DataFrame:
    """(panel, n, low, high, bins) from rows per panel and value.

    Bins have the smaller of the widths by Freedman and Diaconis (from the exact quartiles)
    and by Sturges; the latter alone where the quartiles are equal.
    """
    sizes = counts.groupBy("panel").agg(F.sum("rows").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    ranked = running_totals(counts, ["panel"], "value", ["rows"]).join(sizes, "panel")
    quartile = lambda share: _at_rank(share * (F.col("n") - 1))
    spread = ranked.groupBy("panel", "n", "low", "high").agg((quartile(0.75) - quartile(0.25)).alias("iqr"))
    extent = F.col("high") - F.col("low")
    sturges = extent / (F.log2("n") + 1)
    width = F.when(F.col("iqr") > 0, F.least(2 * F.col("iqr") / F.pow("n", F.lit(1 / 3)), sturges)).otherwise(sturges)
    return spread.select("panel", "n", "low", "high", F.when(extent > 0, F.ceil(extent / width)).otherwise(1).cast("int").alias("bins"))


def histogram_auto_bins(df: DataFrame, label: str) -> DataFrame:
    """Cells with rows of each panel: (panel, bins, bin, label, lower, upper, rows, share).

    df has panel, value and label; rows without a value are left out.
    Edges are shared by all labels of a panel, and shares are of its rows.
    """
    # Equal values are counted before any shuffle, as there may be only a few panels.
    counts = df.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("panel", "value", label).agg(F.count("*").alias("rows"))
    bins = bin_counts(counts.groupBy("panel", "value").agg(F.sum("rows").alias("rows")))
    width = (F.col("high") - F.col("low")) / F.col("bins")
    place = F.when(width == 0, 0).otherwise(F.least(F.floor((F.col("value") - F.col("low")) / width), F.col("bins") - 1))
    cells = counts.join(bins, "panel").groupBy("panel", "bins", place.cast("int").alias("bin"), label, "low", "high", "n").agg(
        F.sum("rows").alias("rows"))
    lower = F.col("low") + F.col("bin") * width
    return cells.select("panel", "bins", "bin", label, lower.alias("lower"), (lower + width).alias("upper"), "rows",
                        (F.col("rows") / F.col("n")).alias("share"))
