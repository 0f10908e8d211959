"""Reference SQL (DuckDB dialect) for the member-score jobs in
``member_scores.py``, over views named after the tables.  The test suite
compares each job with its statement."""

CURRENT_CTE = """
cur_all AS (
  SELECT * FROM model_outputs
  QUALIFY row_number() OVER (PARTITION BY passenger_id, model ORDER BY scored_at DESC, p_one DESC NULLS LAST) = 1),
cur AS (SELECT * FROM cur_all WHERE p_one IS NOT NULL),
lab AS (SELECT passenger_id, any_value(survived) AS survived FROM passenger_train GROUP BY passenger_id),
lc AS (SELECT cur.*, lab.survived, CAST(p_one > 0.5 AS INTEGER) AS prediction FROM cur JOIN lab USING (passenger_id))
"""

UPSERT_MODEL_OUTPUTS_SQL = f"""WITH {CURRENT_CTE}
SELECT passenger_id, model, fold, p_one, predicted, scored_at FROM cur_all"""

MEMBER_ACCURACY_SQL = f"""WITH {CURRENT_CTE}
SELECT model, count(*) AS rows, count(*) FILTER (WHERE prediction = survived) AS correct,
       count(*) FILTER (WHERE prediction = survived) / count(*) AS accuracy
FROM lc GROUP BY model"""

MEMBER_PRECISION_RECALL_F1_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT model,
        count(*) FILTER (WHERE prediction = 1 AND survived = 1) AS tp,
        count(*) FILTER (WHERE prediction = 1 AND survived = 0) AS fp,
        count(*) FILTER (WHERE prediction = 0 AND survived = 1) AS fn
      FROM lc GROUP BY model),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r"""

AUC_CTE = """
ps AS (SELECT {groups}, p_one, count(*) FILTER (WHERE survived = 1) AS pos,
              count(*) FILTER (WHERE survived = 0) AS neg FROM lc GROUP BY {groups}, p_one),
rk AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {groups} ORDER BY p_one
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM ps),
auc AS (SELECT {groups}, sum(pos) AS positives, sum(neg) AS negatives,
               CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
        FROM rk GROUP BY {groups})
"""

MEMBER_ROC_AUC_SQL = f"""WITH {CURRENT_CTE}, {AUC_CTE.format(groups="model")}
SELECT model, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives, roc_auc FROM auc"""

FOLD_METRICS_REPORT_SQL = f"""WITH {CURRENT_CTE}, {AUC_CTE.format(groups="model, fold")},
c AS (SELECT model, fold, count(*) AS rows,
        count(*) FILTER (WHERE prediction = survived) / count(*) AS accuracy,
        count(*) FILTER (WHERE prediction = 1 AND survived = 1) AS tp,
        count(*) FILTER (WHERE prediction = 1 AND survived = 0) AS fp,
        count(*) FILTER (WHERE prediction = 0 AND survived = 1) AS fn
      FROM lc GROUP BY model, fold),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c),
f AS (SELECT r.model, r.fold, rows, accuracy, precision, recall,
             CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
             auc.roc_auc
      FROM r LEFT JOIN auc ON r.model = auc.model AND r.fold = auc.fold)
SELECT * FROM f
UNION ALL
SELECT model, NULL, sum(rows), avg(accuracy), avg(precision), avg(recall), avg(f1), avg(roc_auc) FROM f GROUP BY model"""

PREDICTION_RATE_GAP_SQL = f"""WITH {CURRENT_CTE},
pr AS (SELECT model, avg(CASE WHEN p_one > 0.5 THEN 1.0 ELSE 0.0 END) AS predicted_rate FROM cur GROUP BY model),
lr AS (SELECT avg(survived) AS label_rate FROM lab)
SELECT model, predicted_rate, label_rate, abs(predicted_rate - label_rate) AS gap,
       abs(predicted_rate - label_rate) <= 0.2 AS within
FROM pr, lr"""

VOTES_CTE = """
v AS (SELECT passenger_id, CAST(count(*) AS INTEGER) AS members,
             CAST(count(*) FILTER (WHERE p_one > 0.5) AS INTEGER) AS votes, avg(p_one) AS mean_p,
             max(greatest(p_one, 1 - p_one)) AS hi, min(least(p_one, 1 - p_one)) AS lo
      FROM cur GROUP BY passenger_id)
"""

HARD_VOTE_SQL = f"""WITH {CURRENT_CTE}, {VOTES_CTE}
SELECT passenger_id, members, votes, CAST(2 * votes >= members AS INTEGER) AS vote FROM v"""

SOFT_VOTE_SQL = f"""WITH {CURRENT_CTE}, {VOTES_CTE}
SELECT passenger_id, members, mean_p, CAST(mean_p > 0.5 AS INTEGER) AS vote FROM v"""

VOTE_CONFIDENCE_SQL = f"""WITH {CURRENT_CTE}, {VOTES_CTE}
SELECT passenger_id, CAST(2 * votes >= members AS INTEGER) AS vote,
       CASE WHEN 2 * votes >= members THEN lo ELSE hi END AS confidence FROM v"""

VOTE_CONFIDENCE_CALIBRATION_SQL = f"""WITH {CURRENT_CTE}, {VOTES_CTE},
c AS (SELECT survived, CAST(2 * votes >= members AS INTEGER) AS vote,
             CASE WHEN 2 * votes >= members THEN lo ELSE hi END AS confidence FROM v JOIN lab USING (passenger_id)),
r AS (SELECT *, 1 + 10 * (rank() OVER (ORDER BY confidence) - 1) // count(*) OVER () AS decile FROM c)
SELECT CAST(decile AS INTEGER) AS decile, min(confidence) AS lowest, max(confidence) AS highest, count(*) AS rows,
       CAST(sum(vote) AS BIGINT) AS ones, count(*) FILTER (WHERE vote = survived) AS correct,
       count(*) FILTER (WHERE vote = survived) / count(*) AS accuracy
FROM r GROUP BY ALL"""

VOTE_DISAGREEMENT_SQL = f"""WITH {CURRENT_CTE}, {VOTES_CTE}
SELECT passenger_id, members, votes, mean_p, CAST(2 * votes >= members AS INTEGER) AS hard,
       CAST(mean_p > 0.5 AS INTEGER) AS soft
FROM v WHERE CAST(2 * votes >= members AS INTEGER) <> CAST(mean_p > 0.5 AS INTEGER)"""

WIDE_CTE = """
w AS (SELECT passenger_id,
        max(p_one) FILTER (WHERE model = 'gbt') AS gbt_p,
        max(p_one) FILTER (WHERE model = 'rf') AS rf_p,
        max(p_one) FILTER (WHERE model = 'mlp') AS mlp_p
      FROM cur GROUP BY passenger_id
      HAVING gbt_p IS NOT NULL AND rf_p IS NOT NULL AND mlp_p IS NOT NULL)
"""

MERGE_MEMBER_OUTPUTS_SQL = f"""WITH {CURRENT_CTE}, {WIDE_CTE}
SELECT w.passenger_id, lab.survived,
       gbt_p, CASE WHEN gbt_p > 0.5 THEN 1.0 ELSE 0.0 END AS gbt_pred,
       rf_p, CASE WHEN rf_p > 0.5 THEN 1.0 ELSE 0.0 END AS rf_pred,
       mlp_p, CASE WHEN mlp_p > 0.5 THEN 1.0 ELSE 0.0 END AS mlp_pred
FROM w LEFT JOIN lab USING (passenger_id)"""

VOTE_LIFT_REPORT_SQL = f"""WITH {CURRENT_CTE}, {WIDE_CTE},
x AS (SELECT w.*, lab.survived,
        CAST(gbt_p > 0.5 AS INTEGER) AS g, CAST(rf_p > 0.5 AS INTEGER) AS r, CAST(mlp_p > 0.5 AS INTEGER) AS m
      FROM w JOIN lab USING (passenger_id))
SELECT 'gbt' AS method, count(*) AS rows, avg(CASE WHEN g = survived THEN 1.0 ELSE 0.0 END) AS accuracy FROM x
UNION ALL SELECT 'rf', count(*), avg(CASE WHEN r = survived THEN 1.0 ELSE 0.0 END) FROM x
UNION ALL SELECT 'mlp', count(*), avg(CASE WHEN m = survived THEN 1.0 ELSE 0.0 END) FROM x
UNION ALL SELECT 'hard_vote', count(*), avg(CASE WHEN CAST(2 * (g + r + m) >= 3 AS INTEGER) = survived THEN 1.0 ELSE 0.0 END) FROM x
UNION ALL SELECT 'soft_vote', count(*), avg(CASE WHEN CAST((gbt_p + rf_p + mlp_p) / 3 > 0.5 AS INTEGER) = survived THEN 1.0 ELSE 0.0 END) FROM x"""

WRITE_VOTE_PREDICTIONS_SQL = f"""WITH {CURRENT_CTE}, {VOTES_CTE}
SELECT passenger_id, CAST(2 * votes >= members AS INTEGER) AS survived FROM v"""
