"""DuckDB SQL for :mod:`churnlight.plans.evaluation`."""

from churnlight.plans.inputs_sql import (
    BASE_CATEGORICAL,
    LABEL,
    SPLITS,
    TEST_ROWS,
    TRAINING_ROWS,
    unpivot_categories,
    with_models,
)

CURVE_CTES = """
    points AS (
        SELECT score_name, score AS threshold, sum(label) AS positives, sum(1 - label) AS negatives,
            sum(positives) OVER from_top::BIGINT AS tp, sum(negatives) OVER from_top::BIGINT AS fp,
            sum(positives) OVER model::BIGINT AS p, sum(negatives) OVER model::BIGINT AS n
        FROM scored GROUP BY score_name, score
        WINDOW model AS (PARTITION BY score_name),
            from_top AS (PARTITION BY score_name ORDER BY score DESC)),
    starts AS (
        SELECT score_name, max(threshold) + 1 AS threshold, 0 AS tp, 0 AS fp, p, n
        FROM points GROUP BY score_name, p, n),
    metrics AS (
        SELECT score_name, threshold, tp, fp, (tp + n - fp) / (p + n) AS accuracy,
            tp / (tp + fp) AS precision, tp / nullif(p, 0) AS recall,
            2 * precision * recall / (precision + recall + 1e-8) AS f1_score
        FROM points),
    best AS (
        FROM (FROM points UNION ALL BY NAME FROM starts) WHERE p > 0 AND n > 0
        QUALIFY row_number() OVER (
            PARTITION BY score_name ORDER BY tp * n - fp * p DESC, threshold DESC) = 1),
    areas AS (
        SELECT score_name, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
            (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY score_name ORDER BY score)
                + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mid_rank
            FROM scored)
        GROUP BY score_name)
"""

WITH_BACKTEST = f"""
    WITH scored AS (
        SELECT score_name, full_dt, score, {LABEL} AS label FROM backtest WHERE isfinite(score)),
    {CURVE_CTES}
"""

EVALUATE_JOB = f"""
    {with_models(TEST_ROWS)},
    scored AS (
        SELECT 'trees' AS score_name, probability AS score, {LABEL} AS label FROM tree_scores),
    {CURVE_CTES}
    SELECT count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
        (SELECT auc FROM areas) AS auc,
        (SELECT max(f1_score) FROM metrics SEMI JOIN best USING (score_name)) AS best_f1,
        any_value(cut) AS threshold,
        sum(label * (score > cut)::INT)::BIGINT AS tp,
        sum((1 - label) * (score > cut)::INT)::BIGINT AS fp,
        sum(label * (score <= cut)::INT)::BIGINT AS fn,
        sum((1 - label) * (score <= cut)::INT)::BIGINT AS tn,
        (SELECT avg(label) FROM scored WHERE score > (SELECT quantile_cont(score, 0.9) FROM scored))
            AS top_decile_rate,
        (SELECT raw_var FROM {SPLITS} GROUP BY raw_var ORDER BY count(*) DESC, raw_var LIMIT 1)
            AS top_feature
    FROM scored LEFT JOIN (SELECT score_name, threshold AS cut FROM best) USING (score_name)
"""

METRIC_CURVE = f"{WITH_BACKTEST} FROM metrics"

ROC_CURVE = f"""
    {WITH_BACKTEST}
    SELECT score_name, threshold, tp / nullif(p, 0) AS true_positive_rate,
        fp / nullif(n, 0) AS false_positive_rate
    FROM (
        FROM points WINDOW from_top AS (PARTITION BY score_name ORDER BY threshold DESC)
        QUALIFY row_number() OVER from_top = 1
            OR [positives, negatives] IS DISTINCT FROM lead([positives, negatives]) OVER from_top
        UNION ALL BY NAME
        FROM starts)
"""

ROC_AUC = f"{WITH_BACKTEST} FROM areas"

YOUDEN_THRESHOLD = f"""
    {WITH_BACKTEST}
    SELECT score_name, threshold, tp / p - fp / n AS youden_j, tp / p AS true_positive_rate,
        fp / n AS false_positive_rate
    FROM best
"""


def _confusion_matrix_sql(thresholds: str) -> str:
    return f"""
    {WITH_BACKTEST}
    SELECT *,
        n_rows / nullif(sum(n_rows) OVER (PARTITION BY score_name, threshold, predicted_label), 0)
            AS share_of_pred,
        n_rows / nullif(sum(n_rows) OVER (PARTITION BY score_name, threshold, true_label), 0)
            AS share_of_true,
        n_rows / sum(n_rows) OVER (PARTITION BY score_name, threshold) AS share_of_all
    FROM (
        SELECT score_name, threshold, true_label, predicted_label,
            count(*) FILTER (label = true_label AND (score > threshold)::INT = predicted_label)
                AS n_rows
        FROM (
            SELECT score_name, threshold, unnest([0, 0, 1, 1]) AS true_label,
                unnest([0, 1, 0, 1]) AS predicted_label
            FROM {thresholds})
        JOIN scored USING (score_name) GROUP BY ALL)
    """


CONFUSION_MATRIX_YOUDEN = _confusion_matrix_sql("best")

CONFUSION_MATRIX_THRESHOLDS = _confusion_matrix_sql("""(
    SELECT score_name, unnest([0.1, 0.25, 0.5, 0.75]::DOUBLE[]) AS threshold
    FROM (SELECT DISTINCT score_name FROM scored))""")

SCORE_DECILES = f"""
    {WITH_BACKTEST},
    levels AS (
        SELECT *, dense_rank() OVER ascending AS level, row_number() OVER ascending - 1 AS place
        FROM scored WINDOW ascending AS (PARTITION BY score_name ORDER BY score)),
    edges AS (
        -- Interpolating between dense ranks orders edges and scores exactly as the values would.
        SELECT e.score_name,
            list(DISTINCT 10 * low.level + tenths % 10 * (high.level - low.level)) AS edges
        FROM (
            SELECT score_name, unnest(range(11)) * (count(*) - 1) AS tenths
            FROM scored GROUP BY score_name) e
        JOIN levels low ON low.score_name = e.score_name AND low.place = tenths // 10
        JOIN levels high ON high.score_name = e.score_name AND high.place = (tenths + 9) // 10
        GROUP BY e.score_name)
    SELECT score_name,
        greatest(len(list_filter(edges, lambda edge: edge < 10 * level)) - 1, 0)::INT
            AS score_group,
        count(*) AS n_rows, avg(score) AS churn_score, avg(label) AS true_score
    FROM levels JOIN edges USING (score_name) WHERE len(edges) > 1 GROUP BY ALL
"""

SCORE_DISTRIBUTION = f"""
    {WITH_BACKTEST},
    ranges AS (
        SELECT score_name, label, count(*) AS n_all,
            min(score) - if(min(score) = max(score), 0.5, 0) AS low,
            max(score) + if(min(score) = max(score), 0.5, 0) AS high
        FROM scored GROUP BY ALL)
    SELECT score_name, label, bin_no, low, high, count(score) AS n_rows,
        count(score) / any_value(n_all) / ((high - low) / 100) AS density
    FROM (SELECT *, unnest(range(100))::INT AS bin_no FROM ranges)
    LEFT JOIN (
        SELECT scored.*, least(floor((score - low) * 100 / (high - low)), 99) AS bin_no
        FROM scored JOIN ranges USING (score_name, label)) USING (score_name, label, bin_no)
    GROUP BY score_name, label, bin_no, low, high
"""

STORED_MODELS_BY_DATE = f"""
    {with_models(TRAINING_ROWS)},
    scored AS (
        SELECT booster, full_dt, concat(booster, full_dt) AS score_name, margin AS score,
            probability, {LABEL} AS label
        FROM (
            SELECT 'trees' AS booster, * FROM tree_scores
            UNION ALL
            SELECT 'linear', * FROM linear_scores)),
    {CURVE_CTES}
    SELECT booster, full_dt, count(*) AS n_rows, n_positive, avg(probability) AS mean_probability,
        auc
    FROM scored JOIN areas USING (score_name) GROUP BY ALL
"""

PREDICTED_RATES_BY_CATEGORY = f"""
    {with_models(TEST_ROWS)}
    SELECT feature, category, count(*) AS n_rows, avg(probability) AS predicted_rate,
        avg({LABEL}) AS observed_rate
    FROM {unpivot_categories("tree_scores", "churn, probability", BASE_CATEGORICAL, "UNKNOWN")}
    GROUP BY feature, category
    HAVING 100 * n_rows >= (SELECT count(*) FROM numbered)
"""
