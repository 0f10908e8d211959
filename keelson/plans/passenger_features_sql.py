"""Reference SQL (DuckDB dialect) for the feature jobs in
``passenger_features.py`` and the fold and grid jobs in ``tuning.py``."""

from keelson.plans.profiling import DECK_SQL, DISTINCT_SCORE, DISTINCT_TRAIN, RULES_SQL, TITLE_SQL

ACCOMPANIED_FLAG_SQL = f"""
SELECT passenger_id, CAST(coalesce(sib_sp, 0) + coalesce(par_ch, 0) >= 1 AS INTEGER) AS accompanied
FROM {DISTINCT_SCORE}"""

NORMALIZED_NAMES_SQL = f"SELECT passenger_id, {RULES_SQL} AS name_normalized FROM {DISTINCT_SCORE}"

PASSENGER_TITLES_SQL = f"SELECT passenger_id, {TITLE_SQL} AS title FROM {DISTINCT_SCORE}"

CABIN_DECKS_SQL = f"SELECT passenger_id, {DECK_SQL} AS deck FROM {DISTINCT_SCORE}"

PORT_MODE_FILL_SQL = f"""
WITH m AS (SELECT embarked AS fill FROM {DISTINCT_TRAIN} WHERE embarked IS NOT NULL
           GROUP BY embarked ORDER BY count(*) DESC, embarked ASC LIMIT 1)
SELECT passenger_id, coalesce(embarked, fill) AS embarked FROM {DISTINCT_SCORE}, m"""

FARE_MEAN_FILL_SQL = f"""
WITH m AS (SELECT avg(fare) AS fill FROM {DISTINCT_TRAIN} WHERE fare IS NOT NULL AND NOT isnan(fare))
SELECT passenger_id, CASE WHEN fare IS NULL OR isnan(fare) THEN fill ELSE fare END AS fare_filled
FROM {DISTINCT_SCORE}, m"""

AGE_FARE_STANDARDIZED_SQL = f"""
WITH m AS (SELECT avg(age) AS ma, stddev_samp(age) AS sa, avg(fare) AS mf, stddev_samp(fare) AS sf
           FROM {DISTINCT_TRAIN})
SELECT passenger_id,
       CASE WHEN age IS NULL THEN NULL WHEN sa = 0 THEN 0.0 ELSE (age - ma) / sa END AS age_scaled,
       CASE WHEN fare IS NULL THEN NULL WHEN sf = 0 THEN 0.0 ELSE (fare - mf) / sf END AS fare_scaled
FROM {DISTINCT_SCORE}, m"""

_FREQ_CATS = f"""
t AS {DISTINCT_TRAIN},
cats AS (
  SELECT col, v, CAST(row_number() OVER (PARTITION BY col ORDER BY n DESC, v ASC) - 1 AS INTEGER) AS idx,
         count(*) OVER (PARTITION BY col) AS k
  FROM (SELECT 'pclass' AS col, CAST(pclass AS VARCHAR) AS v, count(*) AS n FROM t WHERE pclass IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'sex', sex, count(*) FROM t WHERE sex IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'embarked', embarked, count(*) FROM t WHERE embarked IS NOT NULL GROUP BY 2)),
ks AS (SELECT col, any_value(k) AS k FROM cats GROUP BY col),
s AS {DISTINCT_SCORE},
ix AS (
  SELECT s.passenger_id,
    CAST(coalesce((SELECT idx FROM cats WHERE col = 'pclass' AND v = CAST(s.pclass AS VARCHAR)),
                  (SELECT k FROM ks WHERE col = 'pclass')) AS INTEGER) AS pclass_index,
    CAST(coalesce((SELECT idx FROM cats WHERE col = 'sex' AND v = s.sex),
                  (SELECT k FROM ks WHERE col = 'sex')) AS INTEGER) AS sex_index,
    CAST(coalesce((SELECT idx FROM cats WHERE col = 'embarked' AND v = s.embarked),
                  (SELECT k FROM ks WHERE col = 'embarked')) AS INTEGER) AS embarked_index
  FROM s)
"""

CATEGORY_INDEXES_SQL = f"WITH {_FREQ_CATS} SELECT * FROM ix"

ONE_HOT_KEEP_SQL = f"""WITH {_FREQ_CATS}
SELECT passenger_id,
  list_transform(range((SELECT k FROM ks WHERE col = 'pclass') + 1), lambda j: CASE WHEN j = pclass_index THEN 1.0 ELSE 0.0 END) AS pclass_onehot,
  list_transform(range((SELECT k FROM ks WHERE col = 'sex') + 1), lambda j: CASE WHEN j = sex_index THEN 1.0 ELSE 0.0 END) AS sex_onehot,
  list_transform(range((SELECT k FROM ks WHERE col = 'embarked') + 1), lambda j: CASE WHEN j = embarked_index THEN 1.0 ELSE 0.0 END) AS embarked_onehot
FROM ix"""

ONE_HOT_IGNORE_SQL = f"""
WITH t AS {DISTINCT_TRAIN},
pc AS (SELECT list(DISTINCT pclass ORDER BY pclass) AS c FROM t WHERE pclass IS NOT NULL),
sc AS (SELECT list(DISTINCT sex ORDER BY sex) AS c FROM t WHERE sex IS NOT NULL),
ec AS (SELECT list(DISTINCT embarked ORDER BY embarked) AS c FROM t WHERE embarked IS NOT NULL)
SELECT passenger_id,
  list_transform(pc.c, lambda x: CASE WHEN x = s.pclass THEN 1.0 ELSE 0.0 END) AS pclass_onehot,
  list_transform(sc.c, lambda x: CASE WHEN x = s.sex THEN 1.0 ELSE 0.0 END) AS sex_onehot,
  list_transform(ec.c, lambda x: CASE WHEN x = s.embarked THEN 1.0 ELSE 0.0 END) AS embarked_onehot
FROM {DISTINCT_SCORE} s, pc, sc, ec"""

STRATIFIED_FOLDS_SQL = f"""
SELECT passenger_id, survived,
       CAST((row_number() OVER (PARTITION BY survived ORDER BY passenger_id) - 1) % 5 AS INTEGER) AS fold
FROM {DISTINCT_TRAIN}"""

PARAMETER_GRID_SQL = """
WITH a AS (SELECT DISTINCT ON (preset, family, axis, pos) * FROM grid_axes),
lens AS (SELECT preset, family, axis, any_value(param) AS param, count(*) AS n FROM a GROUP BY ALL),
strides AS (SELECT *, coalesce(product(n) OVER (PARTITION BY preset, family ORDER BY axis DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS stride,
                   product(n) OVER (PARTITION BY preset, family) AS total FROM lens),
c AS (SELECT DISTINCT preset, family, CAST(total AS BIGINT) AS total FROM strides),
cand AS (SELECT preset, family, CAST(g.i AS INTEGER) AS candidate FROM c, generate_series(0, c.total - 1) AS g(i)),
pick AS (SELECT cand.preset, cand.family, cand.candidate, s.axis, s.param,
                CAST((cand.candidate // CAST(s.stride AS BIGINT)) % CAST(s.n AS BIGINT) AS INTEGER) AS pos
         FROM cand JOIN strides s ON cand.preset = s.preset AND cand.family = s.family)
SELECT p.preset, p.family, p.candidate, string_agg(p.param || '=' || a.value, ';' ORDER BY p.axis) AS params
FROM pick p JOIN a ON a.preset = p.preset AND a.family = p.family AND a.axis = p.axis AND a.pos = p.pos
GROUP BY p.preset, p.family, p.candidate"""

_MEANS_CTE = """
tr AS (SELECT DISTINCT ON (run_id, family, candidate, fold, metric) * FROM tuning_trials),
cl AS (SELECT * FROM tr WHERE value IS NOT NULL AND NOT isnan(value)),
means AS (SELECT run_id, family, candidate, any_value(preset) AS preset,
            CAST(count(*) FILTER (WHERE metric = 'accuracy') AS INTEGER) AS folds,
            avg(value) FILTER (WHERE metric = 'accuracy') AS accuracy,
            avg(value) FILTER (WHERE metric = 'precision') AS precision,
            avg(value) FILTER (WHERE metric = 'recall') AS recall,
            avg(value) FILTER (WHERE metric = 'f1') AS f1,
            avg(value) FILTER (WHERE metric = 'roc_auc') AS roc_auc
          FROM cl GROUP BY run_id, family, candidate),
win AS (SELECT * FROM means WHERE accuracy IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_id, family ORDER BY round(accuracy, 9) DESC, candidate ASC) = 1)
"""

BEST_CANDIDATE_REPORT_SQL = f"""WITH {_MEANS_CTE}, grid AS ({PARAMETER_GRID_SQL})
SELECT w.run_id, w.family, w.candidate, g.params, w.folds, w.accuracy, w.precision, w.recall, w.f1, w.roc_auc
FROM win w LEFT JOIN grid g ON g.preset = w.preset AND g.family = w.family AND g.candidate = w.candidate"""

CANDIDATE_WIN_COUNTS_SQL = f"""WITH {_MEANS_CTE}
SELECT m.family, m.candidate, count(*) AS runs, count(w.run_id) AS wins, avg(m.accuracy) AS mean_accuracy
FROM means m LEFT JOIN win w ON m.run_id = w.run_id AND m.family = w.family AND m.candidate = w.candidate
WHERE m.accuracy IS NOT NULL
GROUP BY m.family, m.candidate"""
