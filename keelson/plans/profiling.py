"""Exploration jobs over the passenger tables (and any other table).

Each job takes a SparkSession and the folder holding the tables, and returns
a DataFrame.  Labelled and unlabelled exports may contain exact repeats of a
row; jobs that count passengers collapse them by key first, jobs that
describe storage (null counts, column profiles) count rows as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import text
from keelson.operators import profile
from keelson.operators.auto_bins import histogram_auto_bins
from keelson.sources.tables import passengers, read_table

TRAIN = "passenger_train"
SCORE = "passenger_score"


def passenger_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (null, or NaN for doubles) in every labelled-table column."""
    return profile.null_counts(read_table(spark, folder, TRAIN))


def passenger_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Position, type, stored rows and non-missing rows of each unlabelled-table column."""
    return profile.column_profile(read_table(spark, folder, SCORE))


def events_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The same column profile on the events table, with null counts."""
    return profile.column_profile(read_table(spark, folder, "events"), with_nulls=True)


CATEGORICAL = ["pclass", "sex", "sib_sp", "par_ch", "embarked", "cabin"]


def passenger_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency and rank of each value of the categorical columns."""
    return profile.value_counts(passengers(spark, folder, TRAIN, CATEGORICAL), CATEGORICAL)


def explored_columns() -> dict:
    return {
        "sex": F.col("sex"),
        "embarked": F.col("embarked"),
        "pclass": F.col("pclass"),
        "title": text.extract_title("name"),
        "deck": text.deck("cabin"),
    }


def passenger_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of the columns and derived codes looked at before choosing features."""
    return profile.distinct_values(passengers(spark, folder, TRAIN, ["sex", "embarked", "pclass", "name", "cabin"]),
                                   explored_columns())


def passenger_category_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Count, share and survival rate per categorical value and label."""
    feats = {
        "pclass": F.col("pclass"), "sex": F.col("sex"), "embarked": F.col("embarked"),
        "sib_sp": F.col("sib_sp"), "par_ch": F.col("par_ch"),
        "accompanied": text.accompanied(), "title": text.extract_title("name"), "deck": text.deck("cabin"),
    }
    cols = ["survived", "pclass", "sex", "embarked", "sib_sp", "par_ch", "name", "cabin"]
    return profile.category_by_label(passengers(spark, folder, TRAIN, cols), feats, "survived")


def age_histogram_by_label(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Equal-width age histogram with shared edges, by label, as shares of all kept rows."""
    return profile.histogram_by_label(passengers(spark, folder, TRAIN, ["age", "survived"]), "age", "survived", bins)


def fare_histogram_by_class(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Per class, fare histogram by label below 300, with per-class edges."""
    return profile.faceted_distribution(passengers(spark, folder, TRAIN, ["pclass", "fare", "survived"]), "pclass", "fare", "survived",
                                        bins=bins, upper_cut=300.0)


def histograms_with_own_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms of age, and of fares below 300 per class, by label, with as many bins as the data call for."""
    people = passengers(spark, folder, TRAIN, ["pclass", "age", "fare", "survived"])
    panels = F.array(F.struct(F.lit("age").alias("panel"), F.col("age").alias("value")),
                     F.struct(F.concat(F.lit("fare_"), "pclass").alias("panel"),
                              F.when(F.col("fare") < 300, F.col("fare")).alias("value")))
    return histogram_auto_bins(people.select("survived", F.inline(panels)), "survived")


def fare_quantiles_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate fare quartiles and IQR per class (rank error well under 1%)."""
    return profile.quantiles_by_group(passengers(spark, folder, TRAIN, ["pclass", "fare"]), "pclass", "fare")


def survival_rate_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate per title after the honorific rewrite rules."""
    df = passengers(spark, folder, TRAIN, ["name", "survived"])
    title = text.extract_title("name", default=text.DEFAULT_TITLE_DOTTED, rules=True)
    return profile.rate_by_group(df, title, "survived", "title")


def unmatched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Names with no known title token, with the passengers carrying each."""
    names = (passengers(spark, folder, TRAIN, ["name"])
             .unionByName(passengers(spark, folder, SCORE, ["name"])))
    odd = names.where(F.col("name").isNotNull() & ~text.has_known_title("name"))
    return (odd.select("name", "passenger_id").distinct()
            .groupBy("name").agg(F.count(F.lit(1)).alias("passengers")))


def explore_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploration pass as one long table of (section, key, value) facts.

    Sections: column null counts, value frequencies, survival by category and
    the binned age and fare distributions by label.
    """
    def facts(df: DataFrame, section: str, key_cols: list[str], value_col: str) -> DataFrame:
        key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in key_cols])
        return df.select(F.lit(section).alias("section"), key.alias("key"),
                         F.col(value_col).cast("double").alias("value"))

    parts = [
        facts(passenger_null_counts(spark, folder), "nulls", ["column_name"], "nulls"),
        facts(passenger_value_counts(spark, folder), "value_rows", ["column_name", "value"], "rows"),
        facts(passenger_category_by_label(spark, folder), "category_positive_rate",
              ["feature", "value", "survived"], "positive_rate"),
        facts(age_histogram_by_label(spark, folder), "age_share", ["bin", "survived"], "share"),
        facts(fare_histogram_by_class(spark, folder), "fare_rows", ["pclass", "bin", "survived"], "rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) stating what the jobs above return, over
# views named after the tables.  Used by the test suite as exact oracles.

DISTINCT_TRAIN = "(SELECT * FROM passenger_train QUALIFY row_number() OVER (PARTITION BY passenger_id) = 1)"
DISTINCT_SCORE = "(SELECT * FROM passenger_score QUALIFY row_number() OVER (PARTITION BY passenger_id) = 1)"
TITLE_SQL = ("CASE WHEN name IS NULL OR regexp_extract(name, '(Mr\\.|Mrs\\.|Miss\\.|Master\\.|Dr\\.|Rev\\.)', 1) = '' "
             "THEN 'No-Title' ELSE regexp_extract(name, '(Mr\\.|Mrs\\.|Miss\\.|Master\\.|Dr\\.|Rev\\.)', 1) END")
DECK_SQL = "CASE WHEN cabin IS NULL THEN 'No-cabin' ELSE substr(cabin, 1, 1) END"

PASSENGER_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('age', 'fare') else ''}) AS nulls, count(*) AS rows FROM passenger_train"
    for c in ["passenger_id", "survived", "pclass", "name", "sex", "age", "sib_sp", "par_ch", "ticket", "fare",
              "cabin", "embarked"])

PASSENGER_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL{' AND NOT isnan(' + c + ')' if t == 'double' else ''}) AS non_null FROM passenger_score"
    for i, (c, t) in enumerate([("passenger_id", "bigint"), ("pclass", "int"), ("name", "string"), ("sex", "string"),
                                ("age", "double"), ("sib_sp", "int"), ("par_ch", "int"), ("ticket", "string"),
                                ("fare", "double"), ("cabin", "string"), ("embarked", "string")]))

EVENTS_COLUMN_PROFILE_SQL = "SELECT *, rows - non_null AS nulls FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL{' AND NOT isnan(' + c + ')' if t == 'double' else ''}) AS non_null FROM events"
    for i, (c, t) in enumerate([("event_id", "bigint"), ("ts", "timestamp_ntz"), ("user_id", "bigint"),
                                ("event_type", "string"), ("value", "double"), ("props", "string")])) + ")"

PASSENGER_VALUE_COUNTS_SQL = f"""
WITH p AS {DISTINCT_TRAIN},
s AS (
  SELECT 'pclass' AS column_name, CAST(pclass AS VARCHAR) AS value FROM p UNION ALL
  SELECT 'sex', sex FROM p UNION ALL
  SELECT 'sib_sp', CAST(sib_sp AS VARCHAR) FROM p UNION ALL
  SELECT 'par_ch', CAST(par_ch AS VARCHAR) FROM p UNION ALL
  SELECT 'embarked', embarked FROM p UNION ALL
  SELECT 'cabin', cabin FROM p),
c AS (SELECT column_name, value, count(*) AS rows FROM s GROUP BY ALL)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""

PASSENGER_DISTINCT_VALUES_SQL = f"""
WITH p AS {DISTINCT_TRAIN}
SELECT DISTINCT * FROM (
  SELECT 'sex' AS column_name, sex AS value FROM p UNION ALL
  SELECT 'embarked', embarked FROM p UNION ALL
  SELECT 'pclass', CAST(pclass AS VARCHAR) FROM p UNION ALL
  SELECT 'title', {TITLE_SQL} FROM p UNION ALL
  SELECT 'deck', {DECK_SQL} FROM p)
"""

PASSENGER_CATEGORY_BY_LABEL_SQL = f"""
WITH p AS {DISTINCT_TRAIN},
s AS (
  SELECT 'pclass' AS feature, CAST(pclass AS VARCHAR) AS value, survived FROM p UNION ALL
  SELECT 'sex', sex, survived FROM p UNION ALL
  SELECT 'embarked', embarked, survived FROM p UNION ALL
  SELECT 'sib_sp', CAST(sib_sp AS VARCHAR), survived FROM p UNION ALL
  SELECT 'par_ch', CAST(par_ch AS VARCHAR), survived FROM p UNION ALL
  SELECT 'accompanied', CASE WHEN coalesce(sib_sp, 0) + coalesce(par_ch, 0) >= 1 THEN '1' ELSE '0' END, survived FROM p UNION ALL
  SELECT 'title', {TITLE_SQL}, survived FROM p UNION ALL
  SELECT 'deck', {DECK_SQL}, survived FROM p),
c AS (SELECT feature, value, survived, count(*) AS rows FROM s WHERE value IS NOT NULL GROUP BY ALL)
SELECT feature, value, survived, rows,
       rows / sum(rows) OVER (PARTITION BY feature) AS share,
       sum(CASE WHEN survived = 1 THEN rows ELSE 0 END) OVER (PARTITION BY feature, value)
         / sum(rows) OVER (PARTITION BY feature, value) AS positive_rate
FROM c
"""

AGE_HISTOGRAM_BY_LABEL_SQL = f"""
WITH k AS (SELECT age AS x, survived FROM {DISTINCT_TRAIN} WHERE age IS NOT NULL AND NOT isnan(age)),
st AS (SELECT min(x) AS lo, (max(x) - min(x)) / 20 AS width, count(*) AS total FROM k),
b AS (SELECT CASE WHEN width = 0 THEN 0 ELSE least(CAST(floor((x - lo) / width) AS INTEGER), 19) END AS bin,
             survived, lo, width, total FROM k, st)
SELECT bin, survived, any_value(lo) + bin * any_value(width) AS lower,
       any_value(lo) + bin * any_value(width) + any_value(width) AS upper,
       count(*) AS rows, count(*) / any_value(total) AS share
FROM b GROUP BY bin, survived
"""

FARE_HISTOGRAM_BY_CLASS_SQL = f"""
WITH k AS (SELECT pclass, fare AS x, survived FROM {DISTINCT_TRAIN}
           WHERE fare IS NOT NULL AND NOT isnan(fare) AND fare < 300),
st AS (SELECT pclass, min(x) AS lo, (max(x) - min(x)) / 10 AS width FROM k GROUP BY pclass),
b AS (SELECT k.pclass, CASE WHEN width = 0 THEN 0 ELSE least(CAST(floor((x - lo) / width) AS INTEGER), 9) END AS bin,
             survived, lo, width FROM k JOIN st USING (pclass))
SELECT pclass, bin, survived, any_value(lo) + bin * any_value(width) AS lower,
       any_value(lo) + bin * any_value(width) + any_value(width) AS upper, count(*) AS rows
FROM b GROUP BY pclass, bin, survived
"""

RULES_SQL = """CASE
  WHEN regexp_matches(name, 'Mme\\.|Ms\\.|Countess\\.|Lady\\.') THEN regexp_replace(name, 'Mme\\.|Ms\\.|Countess\\.|Lady\\.', 'Mrs.', 'g')
  WHEN regexp_matches(name, 'Mlle\\.') THEN regexp_replace(name, 'Mlle\\.', 'Miss.', 'g')
  WHEN regexp_matches(name, 'Don\\.|Major\\.|Sir\\.|Col\\.|Capt\\.') THEN regexp_replace(name, 'Don\\.|Major\\.|Sir\\.|Col\\.|Capt\\.', 'Mr.', 'g')
  ELSE name END"""

SURVIVAL_RATE_BY_TITLE_SQL = f"""
WITH p AS (SELECT {RULES_SQL} AS name, survived FROM {DISTINCT_TRAIN}),
t AS (SELECT CASE WHEN name IS NULL OR regexp_extract(name, '(Mr\\.|Mrs\\.|Miss\\.|Master\\.|Dr\\.|Rev\\.)', 1) = ''
                  THEN 'No-Title.' ELSE regexp_extract(name, '(Mr\\.|Mrs\\.|Miss\\.|Master\\.|Dr\\.|Rev\\.)', 1) END AS title,
             survived FROM p)
SELECT title, count(*) AS passengers, count(*) FILTER (WHERE survived = 1) AS survivors,
       count(*) FILTER (WHERE survived = 1) / count(*) AS rate
FROM t GROUP BY title
"""

UNMATCHED_TITLES_SQL = f"""
WITH n AS (SELECT passenger_id, name FROM {DISTINCT_TRAIN} UNION ALL SELECT passenger_id, name FROM {DISTINCT_SCORE})
SELECT name, count(DISTINCT passenger_id) AS passengers FROM n
WHERE name IS NOT NULL AND NOT regexp_matches(name, 'Mr\\.|Mrs\\.|Miss\\.|Master\\.|Dr\\.|Rev\\.')
GROUP BY name
"""

HISTOGRAMS_WITH_OWN_BINS_SQL = f"""
WITH p AS {DISTINCT_TRAIN},
v AS (
  SELECT 'age' AS panel, age AS x, survived FROM p WHERE age IS NOT NULL AND NOT isnan(age) UNION ALL
  SELECT 'fare_' || pclass, fare, survived FROM p WHERE fare < 300),
s AS (SELECT panel, count(*) AS n, min(x) AS lo, max(x) - min(x) AS extent,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v GROUP BY panel),
b AS (SELECT *, CAST(CASE WHEN extent = 0 THEN 1 WHEN iqr = 0 THEN ceil(extent / (extent / (log2(n) + 1)))
                     ELSE ceil(extent / least(2 * iqr / pow(n, 1.0 / 3), extent / (log2(n) + 1))) END AS INTEGER) AS bins FROM s),
c AS (SELECT panel, bins, extent / bins AS width, lo, n, survived,
             CASE WHEN extent = 0 THEN 0 ELSE least(CAST(floor((x - lo) / (extent / bins)) AS INTEGER), bins - 1) END AS bin
      FROM v JOIN b USING (panel))
SELECT panel, bins, bin, survived, lo + bin * width AS lower, lo + bin * width + width AS upper, count(*) AS rows, count(*) / n AS share
FROM c GROUP BY panel, bins, bin, survived, lo, width, n
"""
