"""DuckDB SQL for run reports, summary metrics and alerts."""

from collections.abc import Iterable

from peerlens.queries.scores_sql import (
    ALERT_THRESHOLDS,
    APPROACH_SCORES,
    HELD_OUT_METRICS,
    METRICS_TABLE,
)

_KS = (50, 100, 200, 500)
_HEADLINE_METRICS = ["auroc", "auprc", *(f"p@{k}" for k in _KS)]
_ENSEMBLE_NAME = "if(approach = 'weighted', 'Ensemble', 'IterativeEnsemble')"
_VALID_REPORTS = """
SELECT *, (report ->> '$.ensemble_threshold.value')::DOUBLE AS threshold
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS report FROM run_reports)
WHERE json_type(report) = 'OBJECT'
"""


def _numbers(metric_names: Iterable[str]) -> str:
    return ", ".join(
        f"(entry ->> '{m}')::DOUBLE AS {m.replace('@', '_at_')}" for m in metric_names
    )


def _latest(partition_keys: str) -> str:
    order_by = "written_at DESC, report_id DESC"
    return f"{_VALID_REPORTS} QUALIFY row_number() OVER (PARTITION BY {partition_keys} ORDER BY {order_by}) = 1"


def _metric_entries(reports_sql: str) -> str:
    return f"""
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INTEGER AS entry_no
    FROM (SELECT *, json_extract(report, '$.test_metrics[*]') AS entries FROM ({reports_sql}))"""


def _ensemble_entries(reports_sql: str) -> str:
    return f"""
    FROM ({_metric_entries(reports_sql)}) WHERE (entry ->> 'model') = {_ENSEMBLE_NAME}
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY report_id)"""


REPORT_METRICS = f"""
SELECT report_id, run_id, approach, entry_no, entry ->> 'model' AS model,
    {_numbers(["auroc", "auprc"])},
    (entry ->> 'n_pos')::BIGINT AS n_pos, (entry ->> 'n')::BIGINT AS n,
    {_numbers(f"{prefix}@{k}" for k in _KS for prefix in "pr")}, threshold
FROM ({_metric_entries(_VALID_REPORTS)})
"""

REPORT_PARAMETERS = f"""
WITH RECURSIVE nodes AS (
    SELECT report_id, run_id, approach, setting, json_extract(report, setting) AS node
    FROM (SELECT *, unnest(['config', 'best_params']) AS setting FROM ({_VALID_REPORTS}))
    UNION ALL
    SELECT report_id, run_id, approach, setting || '.' || name, json_extract(node, name)
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes)
)
SELECT * EXCLUDE (node), node::DOUBLE AS setting_value
FROM nodes WHERE json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
"""

LEADERBOARD = f"""
SELECT run_id, approach, entry_no,
    CASE entry ->> 'model' WHEN 'LogisticRegression' THEN 'LR'
        WHEN 'IterativeEnsemble' THEN 'Iterative Ensemble' ELSE entry ->> 'model' END AS model,
    {_numbers(_HEADLINE_METRICS)}
FROM ({_metric_entries(_latest("run_id, approach"))})
"""

APPROACH_COMPARISON = f"""
WITH ensembles AS ({_ensemble_entries(_latest("run_id, approach"))})
SELECT run_id, upper(name) AS metric, (w ->> name)::DOUBLE AS weighted_value,
    (u ->> name)::DOUBLE AS undersampled_value,
    CASE sign(weighted_value - undersampled_value)
        WHEN 1 THEN 'Original Ensemble' WHEN 0 THEN 'Tie' WHEN -1 THEN 'Iterative Ensemble'
    END AS winner
FROM (
    SELECT run_id, a.entry AS w, b.entry AS u, unnest({_HEADLINE_METRICS}) AS name
    FROM ensembles a JOIN ensembles b USING (run_id)
    WHERE a.approach = 'weighted' AND b.approach = 'undersampled'
)
"""

LATEST_COMPARISON = f"""
WITH ensembles AS ({_ensemble_entries(_latest("approach"))}), held_out AS ({HELD_OUT_METRICS})
SELECT upper(name) AS metric, (w.entry ->> name)::DOUBLE AS weighted_value,
    (u.entry ->> name)::DOUBLE AS undersampled_value,
    CASE sign(weighted_value - undersampled_value)
        WHEN 1 THEN 'Original Ensemble' WHEN 0 THEN 'Tie' WHEN -1 THEN 'Iterative Ensemble'
    END AS winner,
    a.value AS weighted_held_out, b.value AS undersampled_held_out
FROM (SELECT unnest({_HEADLINE_METRICS}) AS name)
LEFT JOIN ensembles w ON w.approach = 'weighted'
LEFT JOIN ensembles u ON u.approach = 'undersampled'
LEFT JOIN held_out a ON a.approach = 'weighted' AND a.metric = upper(name)
LEFT JOIN held_out b ON b.approach = 'undersampled' AND b.metric = upper(name)
"""

ENSEMBLE_HISTORY = f"""
SELECT report_id, run_id, written_at, {_ENSEMBLE_NAME} AS model, {_numbers(["auroc", "auprc"])}
FROM run_reports
LEFT JOIN (SELECT report_id, entry {_ensemble_entries(_VALID_REPORTS)}) USING (report_id)
"""

WRITTEN_REPORT_METRICS = f"""
SELECT approach,
    (row_number() OVER (PARTITION BY approach ORDER BY list_position(
        ['LogisticRegression', 'GbtNominal', 'GbtOrdinal', 'GbtTarget', 'Ensemble'], model
    )))::INTEGER AS entry_no,
    metrics.*, threshold
FROM ({METRICS_TABLE}) metrics
JOIN ({ALERT_THRESHOLDS}) ON approach = if(model = 'IterativeEnsemble', 'undersampled', 'weighted')
"""

HEADLINE_FIGURES = f"""
WITH latest AS ({_latest("approach")})
SELECT figures.*, report_id, {_numbers(["auroc", "auprc"])}
FROM (
    SELECT approach, count(provider_id) AS total_providers,
        count(*) FILTER (label = 1) AS confirmed, coalesce(100 * avg(label), 0) AS positive_pct,
        median(fraud_score) FILTER (label = 1) AS median_positive_score
    FROM (VALUES ('weighted'), ('undersampled')) AS approaches(approach)
    LEFT JOIN ({APPROACH_SCORES}) USING (approach)
    GROUP BY approach
) figures
LEFT JOIN latest USING (approach)
LEFT JOIN (SELECT report_id, entry {_ensemble_entries("FROM latest")}) USING (report_id)
"""

SCORE_ALERTS = f"""
SELECT provider_id, fraud_score, threshold, scores.label, provider_type, state
FROM (
    SELECT *, (
        SELECT threshold FROM ({_VALID_REPORTS})
        WHERE approach = 'undersampled' AND threshold IS NOT NULL
        ORDER BY written_at DESC, report_id DESC LIMIT 1
    ) AS threshold
    FROM bagged_scores
) scores
LEFT JOIN prior_providers USING (provider_id)
WHERE fraud_score >= threshold
"""
