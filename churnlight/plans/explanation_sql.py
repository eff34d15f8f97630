"""DuckDB SQL for :mod:`churnlight.plans.explanation`."""

from churnlight.plans.inputs_sql import (
    DEFINITIONS,
    IS_TEST_MONTH,
    SCORING_ROWS,
    SPLITS,
    TEST_ROWS,
    with_models,
)
from churnlight.plans.profiling_sql import NUMERIC_PROFILE

WITH_EXPLAINED_BASE = with_models("contract_base")

IMPORTANCE_BY_COLUMN = f"""
    SELECT abs_var, raw_var, category, count(*) AS var_imp,
        var_imp / max(var_imp) OVER () AS var_imp_rel,
        (row_number() OVER (ORDER BY var_imp DESC, abs_var) - 1)::INT AS sort_no
    FROM {SPLITS} GROUP BY abs_var, raw_var, category
"""

IMPORTANCE_BY_FEATURE = f"""
    SELECT raw_var, coalesce(nullif(var_def_en, ''), raw_var) AS var_def_en,
        coalesce(nullif(var_def_de, ''), raw_var) AS var_def_de, var_imp,
        var_imp / max(var_imp) OVER () AS var_imp_rel,
        (row_number() OVER (ORDER BY var_imp DESC, raw_var) - 1)::INT AS sort_no
    FROM (SELECT raw_var, count(*) AS var_imp FROM {SPLITS} GROUP BY raw_var)
    LEFT JOIN {DEFINITIONS} USING (raw_var)
"""

EXPLAIN_JOB = f"""
    {with_models(TEST_ROWS)}
    SELECT abs_var, sort_no, var_imp AS n_splits, avg(contribution) AS mean_contribution,
        avg(abs(contribution)) AS mean_abs_contribution,
        avg(contribution) FILTER (encoded_value = -99999) AS mean_when_missing
    FROM ({IMPORTANCE_BY_COLUMN}) LEFT JOIN contributions USING (abs_var) GROUP BY ALL
"""

ROW_ATTRIBUTIONS = f"""
    {with_models(SCORING_ROWS)}
    SELECT contract_id, full_dt, abs_var, encoded_value, contribution,
        (SELECT sum(leaf_value * share) FROM leaves) AS base_value
    FROM numbered JOIN contributions USING (row_no) SEMI JOIN model_nodes USING (column_key)
"""

LINEAR_ATTRIBUTIONS = f"""
    {with_models(SCORING_ROWS)},
    baselines AS (FROM (
        {WITH_EXPLAINED_BASE}
        SELECT column_key, avg(encoded_value) AS baseline FROM encoded GROUP BY column_key))
    SELECT contract_id, full_dt, raw_var,
        sum(linear_weight * (encoded_value - baseline)) AS contribution,
        (SELECT sum(linear_weight * baseline) FROM baselines JOIN model_columns USING (column_key))
            AS base_value
    FROM numbered JOIN encoded USING (row_no) JOIN baselines USING (column_key)
    GROUP BY row_no, contract_id, full_dt, raw_var
"""

ATTRIBUTION_BY_CATEGORY = f"""
    {WITH_EXPLAINED_BASE}
    SELECT raw_var AS feature, category, avg(contribution) AS mean_contribution,
        (row_number() OVER (PARTITION BY raw_var ORDER BY mean_contribution, category) - 1)::INT
            AS sort_no
    FROM contributions WHERE category IS NOT NULL
    GROUP BY raw_var, category HAVING abs(mean_contribution) >= 0.01
"""

ATTRIBUTION_BOX_STATS = f"""
    {WITH_EXPLAINED_BASE},
    rounded AS (
        SELECT raw_var AS feature, category, round(contribution, 13) AS c FROM contributions)
    SELECT feature, category, q1, q2, q3,
        min(c) FILTER (c >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
        max(c) FILTER (c <= q3 + 1.5 * (q3 - q1)) AS whisker_high
    FROM rounded JOIN (
        SELECT feature, category, quantile_cont(c, 0.25) AS q1, quantile_cont(c, 0.5) AS q2,
            quantile_cont(c, 0.75) AS q3
        FROM rounded GROUP BY ALL HAVING abs(avg(c)) >= 0.01) USING (feature, category)
    GROUP BY ALL
"""

ATTRIBUTION_OF_MISSING = f"""
    {WITH_EXPLAINED_BASE}
    SELECT abs_var AS feature, count(*) AS n_missing, avg(contribution) AS mean_contribution
    FROM contributions WHERE encoded_value = -99999 GROUP BY abs_var
"""

ATTRIBUTION_NUMERIC_SUMMARY = f"""
    {WITH_EXPLAINED_BASE}
    SELECT abs_var AS feature,
        (row_number() OVER (ORDER BY avg(abs(contribution)) DESC, abs_var) - 1)::INT AS sort_no,
        avg(abs(contribution)) AS mean_abs, min(contribution) AS lowest,
        quantile_cont(contribution, 0.05) AS p05, quantile_cont(contribution, 0.5) AS p50,
        quantile_cont(contribution, 0.95) AS p95, max(contribution) AS highest
    FROM contributions WHERE category IS NULL GROUP BY abs_var
"""

ATTRIBUTION_DEPENDENCE = f"""
    {with_models(f"(FROM contract_base WHERE {IS_TEST_MONTH})")},
    present AS (
        SELECT feature, encoded_value, contribution, abs(encoded_value - mean) AS distance, std
        FROM contributions JOIN ({NUMERIC_PROFILE}) ON feature = abs_var
        WHERE encoded_value <> -99999 AND n_values >= 2),
    reach AS (
        SELECT feature, min(step) AS step
        FROM (
            SELECT feature, step FROM (SELECT *, unnest(range(1, 31)) AS step FROM present)
            GROUP BY feature, step
            HAVING 100 * count(*) FILTER (distance <= step / 10 * (std + 10)) > 95 * count(*)
                OR step = 30)
        GROUP BY feature)
    SELECT feature, encoded_value AS feature_value, count(*) AS n_rows,
        avg(contribution) AS mean_contribution, min(contribution) AS min_contribution,
        max(contribution) AS max_contribution
    FROM present JOIN reach USING (feature) WHERE distance <= step / 10 * (std + 10) GROUP BY ALL
"""

WITH_PARTNERS = f"""
    {WITH_EXPLAINED_BASE},
    banded AS (
        SELECT row_no, column_key, abs_var, category, encoded_value, contribution,
            list_max(list_filter(thresholds, lambda t: t <= encoded_value)) AS band
        FROM contributions
        JOIN (SELECT column_key, list(threshold) AS thresholds FROM model_nodes GROUP BY ALL)
            USING (column_key)),
    meetings AS (
        SELECT DISTINCT a.column_key AS own_key, b.column_key AS other_key
        FROM conditions a JOIN conditions b USING (leaf_key) WHERE own_key <> other_key),
    crossed AS (
        SELECT own.abs_var AS feature, own.band AS value_from, other.abs_var AS partner,
            other.band AS partner_from, count(*) AS n_rows,
            avg(own.contribution) AS mean_contribution, var_pop(own.contribution) AS variance,
            sum(n_rows * mean_contribution) OVER own_band / sum(n_rows) OVER own_band AS band_mean
        FROM banded own JOIN meetings ON own.column_key = own_key
        JOIN banded other ON other.row_no = own.row_no AND other.column_key = other_key
        WHERE own.category IS NULL AND own.encoded_value <> -99999
        GROUP BY own.abs_var, own.band, other.abs_var, other.band
        WINDOW own_band AS (PARTITION BY own.abs_var, own.band, other.abs_var)),
    partners AS (
        SELECT feature, partner,
            sqrt(sum(n_rows * (mean_contribution - band_mean) ^ 2) / sum(n_rows)) AS strength,
            strength ^ 2 / (strength ^ 2 + sum(n_rows * variance) / sum(n_rows)) AS explained_share
        FROM crossed GROUP BY feature, partner HAVING strength > 1e-12
        QUALIFY row_number() OVER (PARTITION BY feature ORDER BY strength DESC) = 1)
"""

ATTRIBUTION_INTERACTION_PARTNER = f"""
    {WITH_PARTNERS}
    SELECT abs_var AS feature, partner, coalesce(strength, 0) AS strength, explained_share
    FROM model_columns LEFT JOIN partners ON feature = abs_var WHERE NOT contains(abs_var, '§§')
"""

ATTRIBUTION_BY_PARTNER = f"""
    {WITH_PARTNERS}
    SELECT feature, value_from, partner, partner_from, n_rows, mean_contribution
    FROM crossed SEMI JOIN partners USING (feature, partner)
"""
