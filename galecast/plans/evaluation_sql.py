"""The evaluation jobs restated as plain SQL over the landed tables."""


def label_sql(col: str, labels=("Clear", "Cloudy", "Precipitation", "Severe")) -> str:
    """Canonical label of `col`: white space and one trailing '.' trimmed, case ignored; else null."""
    trimmed = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    core = rf"lower(regexp_replace(regexp_replace({trimmed}, '\.$', ''), '^\s+|\s+$', '', 'g'))"
    whens = " ".join(f"WHEN '{lab.lower()}' THEN '{lab}'" for lab in labels)
    return f"(CASE {core} {whens} END)"


BENCHMARK_SET_SQL = f"""SELECT label_id, phrase_long, category FROM (
  SELECT label_id, phrase_long, {label_sql('category')} AS category, md5(CAST(label_id AS VARCHAR)) AS h
  FROM condition_labels) WHERE category IS NOT NULL ORDER BY h LIMIT 100"""

PAIRS_SQL = f"""pairs AS (
  SELECT r.prompt_version, {label_sql('r.predicted')} AS prediction, t.truth
  FROM model_runs r JOIN (SELECT label_id, {label_sql('category')} AS truth FROM condition_labels) t
    ON r.label_id = t.label_id
  WHERE r.task = 'classify' AND t.truth IS NOT NULL
),
labels(label) AS (VALUES ('Clear'), ('Cloudy'), ('Precipitation'), ('Severe')),
metrics AS (
  SELECT p.prompt_version, l.label,
         count(CASE WHEN p.truth = l.label THEN 1 END) AS support,
         count(CASE WHEN p.prediction = l.label THEN 1 END) AS predicted_count,
         count(CASE WHEN p.truth = l.label AND p.prediction = l.label THEN 1 END) AS true_positives
  FROM pairs p CROSS JOIN labels l GROUP BY 1, 2
),
acc AS (SELECT prompt_version, count(CASE WHEN prediction = truth THEN 1 END) / count(*) AS accuracy
        FROM pairs GROUP BY 1)"""

CLASSIFICATION_METRICS_SQL = f"""WITH {PAIRS_SQL}
SELECT m.prompt_version, m.label, m.support, m.predicted_count, m.true_positives,
       CASE WHEN m.predicted_count > 0 THEN m.true_positives / m.predicted_count END AS precision,
       CASE WHEN m.support > 0 THEN m.true_positives / m.support END AS recall, a.accuracy
FROM metrics m JOIN acc a USING (prompt_version)"""

ACCURACY_GATE_SQL = f"""WITH {PAIRS_SQL}
SELECT prompt_version, accuracy, 0.8 AS threshold, coalesce(accuracy >= 0.8, false) AS passed FROM acc"""

JUDGE_VERDICTS_SQL = f"""SELECT prediction_id, run_date, prompt_version,
       {label_sql('judge_reply', ('Correct', 'Incorrect'))} AS judge_verdict
FROM model_runs WHERE task = 'classify'"""

AGREEMENT_OVER_TIME_SQL = f"""WITH v AS ({JUDGE_VERDICTS_SQL})
SELECT run_date, prompt_version, count(*) AS judged, count(CASE WHEN judge_verdict = 'Correct' THEN 1 END) AS agreed,
       count(CASE WHEN judge_verdict = 'Correct' THEN 1 END) / count(*) AS agreement
FROM v WHERE judge_verdict IS NOT NULL GROUP BY 1, 2"""

PARSE_MODEL_REPLIES_SQL = r"""WITH r AS (
  SELECT prediction_id, task, reply_text, regexp_replace(reply_text, '^\s+|\s+$', '', 'g') AS t
  FROM model_runs WHERE task IN ('flight_suitability', 'event_advice')
),
j AS (
  SELECT *, CASE WHEN reply_text IS NOT NULL AND json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_obj
  FROM r
),
m AS (
  SELECT prediction_id, task, reply_text, is_obj,
    CASE WHEN is_obj AND task = 'flight_suitability' THEN
      CASE WHEN json_type(t, '$.suitability') = 'VARCHAR' THEN json_extract_string(t, '$.suitability') END END AS suitability,
    CASE WHEN is_obj AND task = 'flight_suitability' THEN
      CASE WHEN json_type(t, '$.reason') = 'VARCHAR' THEN json_extract_string(t, '$.reason') END END AS reason,
    CASE WHEN is_obj AND task = 'event_advice' THEN
      CASE WHEN json_type(t, '$.recommendation') = 'VARCHAR' THEN json_extract_string(t, '$.recommendation') END END AS recommendation,
    CASE WHEN is_obj AND task = 'event_advice' THEN
      CASE WHEN json_type(t, '$.risk_level') = 'VARCHAR' THEN json_extract_string(t, '$.risk_level') END END AS risk_level
  FROM j
)
SELECT prediction_id, task,
  CASE WHEN reply_text IS NULL THEN 'missing' WHEN NOT is_obj THEN 'malformed'
       WHEN coalesce(suitability, reason, recommendation, risk_level) IS NULL THEN 'empty' ELSE 'ok' END AS status,
  suitability, reason, recommendation, risk_level
FROM m"""

CALLS_SQL = f"""c AS (
  SELECT r.*, coalesce({label_sql('r.predicted')} = t.truth, false) AS is_right, {label_sql('r.judge_reply', ('Correct', 'Incorrect'))} AS verdict
  FROM model_runs r JOIN (SELECT label_id, {label_sql('category')} AS truth FROM condition_labels) t ON r.label_id = t.label_id
  WHERE r.task = 'classify' AND t.truth IS NOT NULL
)"""

COMPARE_PROMPT_VERSIONS_SQL = f"""WITH {CALLS_SQL},
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY prompt_version, label_id ORDER BY run_date DESC, prediction_id DESC) = 1)
SELECT a.prompt_version AS old_version, b.prompt_version AS new_version, count(*) AS shared,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS newly_right, count(*) FILTER (a.is_right AND NOT b.is_right) AS newly_wrong,
       (count(*) FILTER (NOT a.is_right AND b.is_right) - count(*) FILTER (a.is_right AND NOT b.is_right)) / count(*) AS accuracy_change
FROM l a JOIN l b ON a.label_id = b.label_id AND a.prompt_version < b.prompt_version GROUP BY 1, 2"""

JUDGE_LABEL_AGREEMENT_SQL = f"""WITH {CALLS_SQL}
SELECT run_date, prompt_version, count(*) AS judged, count(*) FILTER ((verdict = 'Correct') = is_right) AS agreed,
       count(*) FILTER (verdict = 'Correct' AND NOT is_right) AS wrongly_accepted,
       count(*) FILTER (verdict = 'Incorrect' AND is_right) AS wrongly_rejected,
       count(*) FILTER ((verdict = 'Correct') = is_right) / count(*) AS agreement
FROM c WHERE verdict IS NOT NULL GROUP BY 1, 2"""

MODEL_ENDPOINT_REPORT_SQL = f"""WITH replies AS ({PARSE_MODEL_REPLIES_SQL}),
c AS (
  SELECT r.*, t.truth, {label_sql('r.predicted')} AS prediction, p.status
  FROM model_runs r LEFT JOIN (SELECT label_id, {label_sql('category')} AS truth FROM condition_labels) t
    ON r.label_id = t.label_id AND r.task = 'classify'
  LEFT JOIN replies p ON r.prediction_id = p.prediction_id
  WHERE r.task IN ('classify', 'flight_suitability', 'event_advice'))
SELECT model_name, prompt_version, task, count(*) AS calls, count(error) AS failed,
       count(*) FILTER (error IS NULL AND CASE WHEN task = 'classify' THEN prediction IS NULL ELSE status <> 'ok' END) AS unusable,
       count(*) - count(DISTINCT input_text) AS repeated_calls,
       quantile_disc(latency_ms, 0.5) AS latency_p50_ms, quantile_disc(latency_ms, 0.95) AS latency_p95_ms,
       avg(CASE WHEN truth IS NOT NULL THEN CAST(prediction IS NOT DISTINCT FROM truth AS INTEGER) END) AS accuracy
FROM c GROUP BY 1, 2, 3"""
