"""DuckDB SQL for score blending, ranking metrics, score distributions and shortlists."""

from peerlens.queries.peers_sql import CURRENT_MAIN_REASONS
from peerlens.queries.preparation_sql import LABELED_PROVIDERS

_K_VALUES = [50, 100, 200, 500, 1000]
_MEMBER_COLUMNS = [
    "gbt_nominal_score",
    "gbt_ordinal_score",
    "gbt_target_score",
    "lr_score",
]


def _share(column: str) -> str:
    avg_rank = f"rank() OVER (ORDER BY {column}) + (count(*) OVER (PARTITION BY {column}) - 1) / 2"
    return f"CASE WHEN {column} IS NOT NULL THEN ({avg_rank}) / count({column}) OVER () END"


def _round_half_even_sql(expr: str, decimals: int) -> str:
    """Build SQL that rounds a double half to even, using its printed decimal representation."""
    scaled = f"(({expr})::VARCHAR::DECIMAL(26, 24) * {10**decimals})"
    is_tie = f"{scaled} - floor({scaled}) = 0.5"
    return f"if({is_tie}, 2 * round({scaled}::DOUBLE / 2), round({scaled})::DOUBLE) / 1e{decimals}"


def _threshold_counts_sql(scores_sql: str) -> str:
    return f"""
    SELECT model, score, count(*) AS n, sum(label)::BIGINT AS n_pos,
        (sum(count(*)) OVER higher)::BIGINT AS n_flagged,
        (sum(sum(label)) OVER higher)::BIGINT AS n_hits,
        sum(count(*)) OVER whole AS n_all, sum(sum(label)) OVER whole AS n_pos_all
    FROM ({scores_sql}) WHERE score IS NOT NULL AND label IS NOT NULL
    GROUP BY model, score
    WINDOW whole AS (PARTITION BY model), higher AS (PARTITION BY model ORDER BY score DESC)"""


def _auc_metrics_sql(scores_sql: str) -> str:
    return f"""
    SELECT model, sum(n)::BIGINT AS n, sum(n_pos)::BIGINT AS n_pos, sum(n_pos) / sum(n) AS baseline,
        sum((n - n_pos) * (n_hits - n_pos / 2)) / nullif(sum(n_pos) * sum(n - n_pos), 0) AS auroc,
        sum(n_pos * n_hits / n_flagged) / nullif(sum(n_pos), 0) AS auprc,
        count(*) + 1 AS curve_points
    FROM ({_threshold_counts_sql(scores_sql)}) GROUP BY model"""


def _metrics_at_k_sql(scores_sql: str) -> str:
    return f"""
    SELECT model, k, count(*) FILTER (label = 1 AND place <= k) AS n_hits,
        n_hits / k AS precision_at_k, coalesce(n_hits / nullif(sum(label), 0), 0) AS recall_at_k
    FROM (
        SELECT *, unnest({_K_VALUES}) AS k FROM (
            SELECT *, row_number() OVER (PARTITION BY model ORDER BY score DESC, provider_id) place
            FROM ({scores_sql}) WHERE score IS NOT NULL AND label IS NOT NULL
        )
    )
    GROUP BY model, k"""


def _report_metrics_sql(scores_sql: str) -> str:
    at_k_cols = ", ".join(
        _round_half_even_sql(f"max({metric}_at_k) FILTER (k = {k})", 4)
        + f" AS {metric[0]}_at_{k}"
        for k in _K_VALUES[:-1]
        for metric in ("precision", "recall")
    )
    return f"""
    SELECT model, {_round_half_even_sql("auroc", 6)} AS auroc, {_round_half_even_sql("auprc", 6)} AS auprc, n_pos, n,
        at_k.* EXCLUDE (model)
    FROM ({_auc_metrics_sql(scores_sql)})
    JOIN (SELECT model, {at_k_cols} FROM ({_metrics_at_k_sql(scores_sql)}) GROUP BY model) at_k USING (model)"""


def _histogram_sql(negative_bins: int, positive_bins: int) -> str:
    return f"""
    WITH scored AS (FROM bagged_scores WHERE fraud_score IS NOT NULL AND label IS NOT NULL),
    ranges AS (
        SELECT label, count(*) AS n, if(label = 0, {negative_bins}, {positive_bins}) AS bins,
            if(min(fraud_score) = max(fraud_score), 0.5, 0) AS margin,
            min(fraud_score) - margin AS lo, max(fraud_score) + margin AS hi,
            (hi - lo) / bins AS width
        FROM scored GROUP BY label
    ),
    counts AS (
        SELECT label, least(bins, 1 + floor((fraud_score - lo) / (hi - lo) * bins)) AS bin_no,
            count(*) AS size
        FROM scored JOIN ranges USING (label) GROUP BY ALL
    )
    SELECT label, bin_no::INTEGER AS bin_no, lo + (bin_no - 1) * width AS bin_low,
        lo + bin_no * width AS bin_high, coalesce(size, 0) AS n_providers,
        n_providers / (n * width) AS density
    FROM (SELECT *, unnest(generate_series(1, bins)) AS bin_no FROM ranges)
    LEFT JOIN counts USING (label, bin_no)"""


def _risk_rank_sql(scores_sql: str) -> str:
    order_by = "fraud_score DESC NULLS LAST, provider_id"
    return f"SELECT (row_number() OVER (ORDER BY {order_by}))::INTEGER AS risk_rank, * FROM ({scores_sql})"


PERCENTILE_RANKS = f"""
SELECT provider_id,
    {", ".join(f"{_share(c)} AS {c.replace('_score', '_share')}" for c in _MEMBER_COLUMNS)}
FROM model_scores
"""

RANK_BLEND = f"""
SELECT provider_id,
    0.05 * gbt_nominal_share + 0.45 * gbt_ordinal_share + 0.40 * gbt_target_share + 0.10 * lr_share
        AS fraud_score,
    {", ".join(_MEMBER_COLUMNS)}, label
FROM model_scores JOIN ({PERCENTILE_RANKS}) USING (provider_id)
"""

APPROACH_SCORES = f"""
SELECT 'weighted' AS approach, provider_id, fraud_score, label FROM ({RANK_BLEND})
UNION ALL SELECT 'undersampled', provider_id, fraud_score, label FROM bagged_scores
"""

_MEMBER_SCORES = """
SELECT 'LogisticRegression' AS model, provider_id, lr_score AS score, label FROM model_scores
UNION ALL SELECT 'GbtNominal', provider_id, gbt_nominal_score, label FROM model_scores
UNION ALL SELECT 'GbtOrdinal', provider_id, gbt_ordinal_score, label FROM model_scores
UNION ALL SELECT 'GbtTarget', provider_id, gbt_target_score, label FROM model_scores
"""
_ALL_MODEL_SCORES = f"""{_MEMBER_SCORES}
UNION ALL SELECT 'Ensemble', provider_id, fraud_score, label FROM ({RANK_BLEND})
UNION ALL SELECT 'IterativeEnsemble', provider_id, fraud_score, label FROM bagged_scores
"""
_SCORES_WITH_SPECIALTY = """
SELECT coalesce(provider_type, 'Unknown') AS model, provider_id, state, total_payment,
    fraud_score AS score, s.label
FROM bagged_scores s LEFT JOIN prior_providers USING (provider_id)
"""

AUROC_BY_MODEL = (
    f"SELECT model, n, n_pos, auroc FROM ({_auc_metrics_sql(_MEMBER_SCORES)})"
)

AVERAGE_PRECISIONS = (
    f"SELECT model, n, n_pos, baseline, auprc FROM ({_auc_metrics_sql(_MEMBER_SCORES)})"
)

AUC_BY_SPECIALTY = f"""
SELECT model AS provider_type, n, n_pos, auroc, auprc FROM ({_auc_metrics_sql(_SCORES_WITH_SPECIALTY)})
"""

PR_CURVES = f"""
WITH levels AS ({_threshold_counts_sql(_MEMBER_SCORES)})
SELECT model, row_number() OVER (PARTITION BY model ORDER BY score DESC) AS point_no,
    score AS threshold, n_flagged, n_hits, n_hits / n_flagged AS curve_precision,
    n_hits / nullif(n_pos_all, 0) AS curve_recall, n_pos_all / n_all AS baseline
FROM levels
UNION ALL SELECT DISTINCT model, 0, NULL, 0, 0, 1, 0, n_pos_all / n_all FROM levels
"""

PRECISION_RECALL_AT_K = _metrics_at_k_sql(_MEMBER_SCORES)

METRICS_TABLE = _report_metrics_sql(_ALL_MODEL_SCORES)

METRICS_ON_LATER_LABELS = _report_metrics_sql(f"""
SELECT model, provider_id, score, later.label
FROM ({_ALL_MODEL_SCORES}) scored JOIN prior_providers later USING (provider_id)
WHERE scored.label = 0
""")

WORKLOAD_FOR_RECALL = f"""
SELECT model, target_pct, score AS threshold, n_flagged, n_hits,
    n_hits / n_flagged / (n_pos_all / n_all) AS lift
FROM (SELECT *, unnest([10, 25, 50, 75, 90]) AS target_pct FROM ({_threshold_counts_sql(_MEMBER_SCORES)}))
WHERE n_hits > 0 AND 100 * n_hits >= target_pct * n_pos_all
QUALIFY row_number() OVER (PARTITION BY model, target_pct ORDER BY score DESC) = 1
"""

EVALUATION_SUMMARY = f"""
SELECT model, n, n_pos, baseline, auprc, curve_points,
    {", ".join(f"max(precision_at_k) FILTER (k = {k}) AS p_at_{k}" for k in _K_VALUES)}
FROM ({_auc_metrics_sql(_ALL_MODEL_SCORES)}) JOIN ({_metrics_at_k_sql(_ALL_MODEL_SCORES)}) USING (model)
GROUP BY ALL
"""

ALERT_THRESHOLDS = f"""
SELECT approach, count(fraud_score) AS n, quantile_cont(fraud_score, 0.99) AS threshold
FROM (VALUES ('weighted'), ('undersampled')) AS approaches(approach)
LEFT JOIN ({APPROACH_SCORES}) USING (approach)
GROUP BY approach
"""

SCORE_SUMMARY = """
SELECT 100 * avg(label) AS pos_rate_pct,
    median(fraud_score) FILTER (label = 1) AS median_pos,
    median(fraud_score) FILTER (label = 0) AS median_neg,
    quantile_cont(fraud_score, 0.99) FILTER (label = 0) AS p99_neg
FROM bagged_scores
"""

SCORE_HISTOGRAM = f"SELECT * EXCLUDE (density) FROM ({_histogram_sql(100, 20)})"

SCORE_DENSITY = f"SELECT * EXCLUDE (n_providers) FROM ({_histogram_sql(80, 40)})"

SCORE_DECILES = """
SELECT greatest(1, ceil(10 * (place - 1) / (n - 1)))::INTEGER AS decile, count(*) AS n_providers,
    sum(label)::BIGINT AS n_pos, 100 * avg(label) AS positive_pct
FROM (
    SELECT label, row_number() OVER (ORDER BY fraud_score, provider_id) place, count(*) OVER () AS n
    FROM bagged_scores WHERE fraud_score IS NOT NULL AND label IS NOT NULL
)
WHERE n >= 100
GROUP BY decile
"""

TOP_RISK = f"""
SELECT risk_rank, provider_id,
    {", ".join(f"{_round_half_even_sql(c, 6)} AS {c}" for c in ["fraud_score", *_MEMBER_COLUMNS])}, label
FROM ({_risk_rank_sql(RANK_BLEND)}) WHERE risk_rank <= 200
"""

TOP_CONFIRMED = f"""
SELECT risk_rank, provider_id, {_round_half_even_sql("fraud_score", 6)} AS fraud_score, label
FROM ({_risk_rank_sql("FROM bagged_scores WHERE label = 1")}) WHERE risk_rank <= 200
"""

TOP_RISK_BY_SPECIALTY = f"""
SELECT model AS provider_type,
    (row_number() OVER (PARTITION BY model ORDER BY score DESC, provider_id))::INTEGER AS risk_rank,
    provider_id, state, total_payment, score AS fraud_score, label
FROM ({_SCORES_WITH_SPECIALTY}) WHERE score IS NOT NULL
QUALIFY risk_rank <= 50
"""

_UNLISTED_PROVIDERS = f"""
SELECT provider_id, provider_type, state, total_payment, fraud_score
FROM bagged_scores JOIN ({LABELED_PROVIDERS}) current USING (provider_id)
WHERE current.label = 0 AND fraud_score IS NOT NULL
"""
LEADS_WITH_REASONS = f"""
FROM ({_risk_rank_sql(_UNLISTED_PROVIDERS)}) leads JOIN ({CURRENT_MAIN_REASONS}) USING (provider_id)
WHERE risk_rank <= 200
"""

_HELD_OUT_JOIN = (
    "SEMI JOIN (FROM score_splits WHERE split = 'test') USING (provider_id)"
)
_HELD_OUT_SCORES = f"""
SELECT approach AS model, provider_id, fraud_score AS score, label FROM ({APPROACH_SCORES})
""".replace("model_scores", f"(FROM model_scores {_HELD_OUT_JOIN})").replace(
    "bagged_scores", f"(FROM bagged_scores {_HELD_OUT_JOIN})"
)
HELD_OUT_METRICS = f"""
SELECT model AS approach, unnest(['AUROC', 'AUPRC']) AS metric, unnest([auroc, auprc]) AS value
FROM ({_auc_metrics_sql(_HELD_OUT_SCORES)})
UNION ALL SELECT model, 'P@' || k, precision_at_k FROM ({_metrics_at_k_sql(_HELD_OUT_SCORES)})
"""

TOP_K_OVERLAP = " UNION ALL ".join(f"""
    SELECT {k} AS k, count(*) - count(DISTINCT provider_id) AS n_both,
        count(DISTINCT provider_id) AS n_either, n_both / nullif(n_either, 0) AS jaccard,
        count(*) FILTER (label = 1 AND approach = 'weighted') AS hits_weighted,
        count(*) FILTER (label = 1 AND approach = 'undersampled') AS hits_undersampled,
        count(DISTINCT provider_id) FILTER (label = 1) AS hits_either
    FROM (
        FROM ({APPROACH_SCORES}) WHERE fraud_score IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY approach ORDER BY -fraud_score, provider_id) <= {k}
    )""" for k in _K_VALUES)
