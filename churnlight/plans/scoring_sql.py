"""DuckDB SQL for :mod:`churnlight.plans.scoring`."""

from churnlight.plans.inputs_sql import (
    LABEL,
    SCORING_ROWS,
    TRAINING_ROWS,
    round_to_four_decimals,
    with_models,
)

SCORE_LAYOUT = f"""
    full_dt, 'General_Churn' AS seg_scr_model, 'contract_id' AS seg_scr_level_cd,
    contract_id AS seg_scr_level_id, {round_to_four_decimals("probability")} AS seg_scr_probability"""

PREDICT_PROBABILITY = f"""
    {with_models("contract_base")}
    SELECT contract_id, full_dt, margin, probability FROM tree_scores
"""

PREDICT_LINEAR = f"""
    {with_models("contract_base")}
    SELECT contract_id, full_dt, margin, probability FROM linear_scores
"""

SCORE_JOB = f"""
    {with_models(SCORING_ROWS)}
    SELECT {SCORE_LAYOUT} FROM tree_scores
"""

SCORE_LABELLED_JOB = f"""
    {with_models(TRAINING_ROWS)}
    SELECT count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
        avg({round_to_four_decimals("probability")}) AS mean_probability,
        (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * (n_rows - n_positive), 0) AS auc
    FROM (
        SELECT probability, {LABEL} AS label,
            (rank() OVER (ORDER BY probability) + count(*) OVER (ORDER BY probability)) / 2
                AS mid_rank
        FROM tree_scores)
"""

SCORE_FILE_EXPORT = rf"""
    SELECT concat(
        full_dt, '|',
        if(regexp_matches(score_name, '[|"\r\n]'),
            '"' || replace(score_name, '"', '""') || '"', score_name),
        '|contract_id|', contract_id, '|',
        regexp_replace(printf('%.4f', {round_to_four_decimals("score")}), '0{{1,3}}$', '')) AS line_text
    FROM backtest WHERE isfinite(score)
"""

SCORE_TABLE_WRITE_BACK = f"""
    {with_models("contract_base")}
    SELECT {SCORE_LAYOUT} FROM tree_scores
    QUALIFY row_number() OVER (
        PARTITION BY full_dt, contract_id ORDER BY load_ts DESC, probability DESC) = 1
"""
