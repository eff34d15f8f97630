"""DuckDB SQL for :mod:`churnlight.plans.runs`."""

from churnlight.plans.scoring_sql import SCORE_JOB

FULL_SCORE_RUN = f"""
    SELECT full_dt, count(*) AS n_rows, count(DISTINCT seg_scr_level_id) AS n_contracts,
        avg(seg_scr_probability) AS mean_probability, min(seg_scr_probability) AS min_probability,
        max(seg_scr_probability) AS max_probability
    FROM ({SCORE_JOB}) GROUP BY full_dt
"""

RESUME_RUN = f"""
    SELECT unnest([1, 2, 3, 4]) AS attempt, unnest(['failed', 'stopped', 'done', 'done']) AS status,
        unnest([0, n, n, n]) AS extract_rows, unnest([0, 0, n, n]) AS score_rows,
        unnest([0, 0, total, total]) AS probability_sum
    FROM (SELECT count(*) AS n, coalesce(sum(seg_scr_probability), 0) AS total FROM ({SCORE_JOB}))
"""

RUN_SNAPSHOT = """
    SELECT score_name, run_id, count(*) AS n_rows, max(full_dt) AS last_dt,
        avg(score) FILTER (isfinite(score)) AS mean_score
    FROM (
        SELECT *, '2016.07.01_06.00' AS run_id FROM backtest WHERE full_dt < DATE '2016-07-01'
        UNION ALL
        SELECT *, '2017.01.01_06.00' FROM backtest)
    GROUP BY score_name, run_id
"""
