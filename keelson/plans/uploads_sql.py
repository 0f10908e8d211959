"""Reference SQL (DuckDB dialect) for the upload jobs in ``uploads.py``.

DuckDB's regular expressions are RE2, where ``$`` already means the very end
of the text; the patterns otherwise equal the ones the jobs use."""

FIELD_RE = '"[^"]*(?:""[^"]*)*"|[^,"]*'

UNQUOTE = """nullif(CASE WHEN f LIKE '"%' AND length(f) >= 2
                      THEN replace(regexp_replace(substr(f, 2), '"$', ''), '""', '"') ELSE f END, '')"""

CLASSIFIED_CTE = f"""
d AS (SELECT * FROM upload_lines QUALIFY row_number() OVER (PARTITION BY upload_id, line_no) = 1),
h AS (SELECT upload_id,
             list_transform(regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), ',({FIELD_RE})', 1),
                            lambda f: coalesce({UNQUOTE}, '')) AS header
      FROM d WHERE line_no = 0),
x AS (SELECT d.*, regexp_replace(d.line, '\\r$', '') AS t, h.header FROM d LEFT JOIN h USING (upload_id)
      WHERE d.line_no > 0),
y AS (SELECT *, list_transform(regexp_extract_all(',' || t, ',({FIELD_RE})', 1), lambda f: {UNQUOTE}) AS vals,
             len(regexp_extract_all(',' || t, ',({FIELD_RE})', 1)) AS nfields,
             regexp_full_match(',' || t, '(?:,(?:{FIELD_RE}))*') AS wf FROM x),
v AS (SELECT *,
        CASE WHEN list_position(header, 'PassengerId') > 0 THEN vals[list_position(header, 'PassengerId')] END AS v_id,
        CASE WHEN list_position(header, 'Survived') > 0 THEN vals[list_position(header, 'Survived')] END AS v_surv,
        CASE WHEN list_position(header, 'Pclass') > 0 THEN vals[list_position(header, 'Pclass')] END AS v_pclass,
        CASE WHEN list_position(header, 'Name') > 0 THEN vals[list_position(header, 'Name')] END AS v_name,
        CASE WHEN list_position(header, 'Sex') > 0 THEN vals[list_position(header, 'Sex')] END AS v_sex,
        CASE WHEN list_position(header, 'Age') > 0 THEN vals[list_position(header, 'Age')] END AS v_age,
        CASE WHEN list_position(header, 'SibSp') > 0 THEN vals[list_position(header, 'SibSp')] END AS v_sibsp,
        CASE WHEN list_position(header, 'Parch') > 0 THEN vals[list_position(header, 'Parch')] END AS v_parch,
        CASE WHEN list_position(header, 'Ticket') > 0 THEN vals[list_position(header, 'Ticket')] END AS v_ticket,
        CASE WHEN list_position(header, 'Fare') > 0 THEN vals[list_position(header, 'Fare')] END AS v_fare,
        CASE WHEN list_position(header, 'Cabin') > 0 THEN vals[list_position(header, 'Cabin')] END AS v_cabin,
        CASE WHEN list_position(header, 'Embarked') > 0 THEN vals[list_position(header, 'Embarked')] END AS v_emb,
        list_position(header, 'Survived') > 0 AS has_surv
      FROM y),
c AS (SELECT *,
        CASE WHEN t = '' THEN NULL
             WHEN NOT wf THEN 'bad_quote'
             WHEN header IS NULL OR nfields <> len(header) THEN 'field_count'
             WHEN NOT (coalesce(regexp_full_match(v_id, '[+-]?[0-9]+'), false) AND TRY_CAST(v_id AS BIGINT) IS NOT NULL)
               OR NOT (coalesce(regexp_full_match(v_pclass, '[+-]?[0-9]+'), false) AND TRY_CAST(v_pclass AS INTEGER) IS NOT NULL)
               OR NOT (coalesce(regexp_full_match(v_sibsp, '[+-]?[0-9]+'), false) AND TRY_CAST(v_sibsp AS INTEGER) IS NOT NULL)
               OR NOT (coalesce(regexp_full_match(v_parch, '[+-]?[0-9]+'), false) AND TRY_CAST(v_parch AS INTEGER) IS NOT NULL)
               OR (has_surv AND NOT (coalesce(regexp_full_match(v_surv, '[+-]?[0-9]+'), false)
                                     AND coalesce(TRY_CAST(v_surv AS BIGINT) IN (0, 1), false)))
               OR (v_age IS NOT NULL AND NOT regexp_full_match(v_age, '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))
               OR (v_fare IS NOT NULL AND NOT regexp_full_match(v_fare, '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))
             THEN 'bad_value' END AS reason,
        CASE WHEN t = '' THEN 'blank' END AS blank_flag
      FROM v),
s AS (SELECT *, CASE WHEN blank_flag IS NOT NULL THEN 'blank' WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status
      FROM c)
"""

PARSED_UPLOADS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT upload_id, line_no, kind, CAST(v_id AS BIGINT) AS passenger_id, CAST(v_surv AS INTEGER) AS survived,
       CAST(v_pclass AS INTEGER) AS pclass, v_name AS name, v_sex AS sex, CAST(v_age AS DOUBLE) AS age,
       CAST(v_sibsp AS INTEGER) AS sib_sp, CAST(v_parch AS INTEGER) AS par_ch, v_ticket AS ticket,
       CAST(v_fare AS DOUBLE) AS fare, v_cabin AS cabin, v_emb AS embarked
FROM s WHERE status = 'valid'"""

UPLOAD_REJECTS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT upload_id, line_no, reason, line FROM s WHERE status = 'rejected'"""

UPLOAD_QUALITY_REPORT_SQL = f"""WITH {CLASSIFIED_CTE},
st AS (SELECT upload_id, count(*) AS stored, any_value(kind) AS kind, any_value(file_name) AS file_name,
              min(received_at) AS first_received, min(sent_at) AS first_sent,
              count(DISTINCT line_no) AS pairs FROM upload_lines GROUP BY upload_id),
pl AS (SELECT upload_id, count(*) AS lines, count(*) FILTER (WHERE status = 'valid') AS good,
              count(*) FILTER (WHERE status = 'rejected') AS rejected,
              count(*) FILTER (WHERE status = 'blank') AS blank FROM s GROUP BY upload_id)
SELECT st.upload_id, kind, file_name, first_received,
       (epoch_us(first_received) - epoch_us(first_sent)) // 1000000 AS lag_seconds,
       coalesce(lines, 0) AS lines, coalesce(good, 0) AS good, coalesce(rejected, 0) AS rejected,
       coalesce(blank, 0) AS blank, stored - pairs AS repeats
FROM st LEFT JOIN pl USING (upload_id)"""

INGEST_UPLOADS_SQL = f"""WITH {CLASSIFIED_CTE},
p AS (SELECT CAST(v_id AS BIGINT) AS passenger_id, CAST(v_surv AS INTEGER) AS survived,
             CAST(v_pclass AS INTEGER) AS pclass, v_name AS name, v_sex AS sex, CAST(v_age AS DOUBLE) AS age,
             CAST(v_sibsp AS INTEGER) AS sib_sp, CAST(v_parch AS INTEGER) AS par_ch, v_ticket AS ticket,
             CAST(v_fare AS DOUBLE) AS fare, v_cabin AS cabin, v_emb AS embarked,
             upload_id, line_no, received_at
      FROM s WHERE status = 'valid')
SELECT * FROM p
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY received_at DESC, upload_id DESC, line_no DESC) = 1"""

STREAM_UPLOAD_COUNTS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT upload_id, count(*) FILTER (WHERE status = 'valid') AS good,
       count(*) FILTER (WHERE status = 'rejected') AS rejected
FROM s GROUP BY upload_id"""
