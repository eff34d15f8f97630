"""DuckDB SQL for :mod:`churnlight.plans.profiling`."""

from churnlight.plans.inputs_sql import (
    BASE_CATEGORICAL,
    DEFINITIONS,
    SUBSCRIBER_CATEGORICAL,
    SUBSCRIBERS,
    TRAINING_ROWS,
    unpivot_categories,
    unpivot_numeric,
)

UNPIVOTED_BASE = unpivot_numeric("contract_base", "full_dt")
UNPIVOTED_TRAINING = unpivot_numeric(TRAINING_ROWS, "churn")
UNPIVOTED_SUBSCRIBERS = unpivot_numeric(
    SUBSCRIBERS,
    "churn",
    "COLUMNS(['senior_citizen', 'monthly_charges', 'total_charges'])",
)

BASE_COLUMNS = """(
    SELECT column_name AS feature,
        CASE WHEN column_type IN ('INTEGER', 'DOUBLE') THEN 'numeric'
            WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'unsupported' END AS kind
    FROM (DESCRIBE contract_base)
    WHERE column_name NOT IN ('contract_id', 'full_dt', 'bpartner_id'))"""


def _with_intervals(unpivoted_sql: str) -> str:
    """Build the ``intervals``, ``kept`` and ``bins`` CTEs by evaluating every interval step."""
    return f"""
    WITH cells AS MATERIALIZED (FROM {unpivoted_sql}),
    centres AS (
        SELECT feature, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
            min(value) AS least_value, max(value) AS greatest_value,
            avg((value IS NULL)::INT) AS missing_share
        FROM cells GROUP BY feature HAVING n_values >= 2),
    steps AS (
        SELECT *, greatest(mean - step_no / 100 * (std + 10), least_value - 1) AS x_min,
            least(mean + step_no / 100 * (std + 10), greatest_value + 1) AS x_max
        FROM (SELECT *, unnest(range(1, 301))::INT AS step_no FROM centres)),
    intervals AS (
        FROM (
            SELECT steps.*, sum(if(value BETWEEN x_min AND x_max, n, 0))::BIGINT AS n_inside
            FROM steps
            JOIN (SELECT feature, value, count(*) AS n FROM cells GROUP BY ALL) USING (feature)
            GROUP BY ALL)
        WHERE 10 * n_inside > 9 * n_values OR step_no = 300
        QUALIFY step_no = min(step_no) OVER (PARTITION BY feature)),
    kept AS (FROM cells JOIN intervals USING (feature) WHERE value BETWEEN x_min AND x_max),
    ranges AS (
        SELECT feature, least(greatest(count(DISTINCT value) // 100, 10), 50)::INT AS n_bins,
            min(value) - if(min(value) = max(value), 0.5, 0) AS low,
            max(value) + if(min(value) = max(value), 0.5, 0) AS high
        FROM kept GROUP BY feature),
    bins AS (
        FROM (SELECT *, unnest(range(n_bins))::INT AS bin_no FROM ranges)
        LEFT JOIN (
            SELECT kept.*, least(floor((value - low) * n_bins / (high - low)), n_bins - 1) AS bin_no
            FROM kept JOIN ranges USING (feature)) USING (feature, bin_no))
    """


def frequent_categories_sql(relation: str, feature_cols: str) -> str:
    """Build a subquery of class counts for categories with at least 1% support in total."""
    return f"""(
        SELECT feature, category, count(*) FILTER (churn = 'Yes') AS yes_count,
            count(*) FILTER (churn = 'No') AS no_count
        FROM {unpivot_categories(relation, "churn", feature_cols, "UNKNOWN")}
        GROUP BY feature, category
        HAVING 100 * (yes_count + no_count) >= (SELECT count(*) FROM {relation}))"""


EXPLORE_JOB = f"""
    {_with_intervals(UNPIVOTED_SUBSCRIBERS)}
    SELECT feature, bucket, kind, coalesce(nullif(var_def_de, ''), feature) AS title,
        yes_count, no_count
    FROM (
        SELECT feature, bin_no::VARCHAR AS bucket, count(*) FILTER (churn = 'Yes') AS yes_count,
            count(*) FILTER (churn = 'No') AS no_count, 'numeric' AS kind
        FROM bins GROUP BY ALL
        UNION ALL
        SELECT *, 'categorical' FROM {frequent_categories_sql("subscribers", SUBSCRIBER_CATEGORICAL)})
    LEFT JOIN {DEFINITIONS} ON raw_var = feature
"""

EXPLORE_ALL_CLASSES_JOB = f"""
    {_with_intervals(UNPIVOTED_TRAINING)},
    buckets AS (
        SELECT feature, bin_no::VARCHAR AS bucket, churn FROM bins
        UNION ALL
        SELECT feature, category, churn
        FROM {unpivot_categories(TRAINING_ROWS, "churn", BASE_CATEGORICAL, "UNKNOWN")}
        QUALIFY 100 * count(churn) OVER (PARTITION BY feature, category)
            >= count(*) OVER (PARTITION BY feature))
    SELECT feature, bucket, outcome AS churn, n_rows, class_mean
    FROM (
        SELECT feature, bucket, outcome, count(*) FILTER (churn = outcome) AS n_rows
        FROM buckets, (SELECT DISTINCT churn AS outcome FROM population_train)
        WHERE outcome IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT feature, churn AS outcome, avg(value) AS class_mean FROM kept GROUP BY ALL)
        USING (feature, outcome)
"""

CLASS_BALANCE_BY_DATE = """
    SELECT full_dt, churn,
        if(churn IS NULL, NULL, dense_rank() OVER (ORDER BY churn NULLS LAST) - 1)::INT AS class_no,
        count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY full_dt) AS share
    FROM population_train GROUP BY full_dt, churn
"""

FEATURE_LABELS = rf"""
    SELECT feature, lang, definition,
        CASE WHEN len(words) < 2 THEN definition ELSE list_reduce(words, lambda so_far, word:
            so_far || if(len(split_part(so_far, chr(10), -1)) + len(word) > 35, chr(10), ' ')
            || word) END AS wrapped
    FROM (
        SELECT feature, lang,
            coalesce(nullif(
                CASE lang WHEN 'EN' THEN var_def_en WHEN 'DE' THEN var_def_de END, ''), feature
            ) AS definition,
            regexp_extract_all(definition, '[^\pZ\t-\r\x85]+') AS words
        FROM (
            SELECT feature, unnest(['EN', 'DE', 'RF']) AS lang
            FROM {BASE_COLUMNS} WHERE kind <> 'unsupported')
        LEFT JOIN {DEFINITIONS} ON raw_var = feature)
"""

FEATURE_SCREENING = f"""
    SELECT feature, kind, coalesce(n_different, 0) = 1 AS single_valued,
        kind <> 'unsupported' AND NOT single_valued AS kept
    FROM {BASE_COLUMNS} LEFT JOIN (
        SELECT feature, count(*) AS n_different
        FROM (
            SELECT feature, value::VARCHAR FROM {UNPIVOTED_BASE}
            UNION
            FROM (
                SELECT load_ts::VARCHAR AS load_ts,
                    con_movein_cleaned_dt::VARCHAR AS con_movein_cleaned_dt, {BASE_CATEGORICAL}
                FROM contract_base)
            UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*))))
        GROUP BY feature) USING (feature)
"""

NUMERIC_FEATURE_STATS = f"""
    SELECT feature, stddev_samp(value) AS std, avg(value) AS mean, -99999::DOUBLE AS imputer
    FROM {UNPIVOTED_TRAINING} GROUP BY feature
"""

NUMERIC_PROFILE = f"""
    SELECT feature, count(value) AS n_values, count(DISTINCT value) AS n_distinct,
        avg((value IS NULL)::INT) AS missing_share, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min_value, max(value) AS max_value
    FROM {UNPIVOTED_BASE} GROUP BY feature
"""

COVERAGE_INTERVALS = f"""
    {_with_intervals(UNPIVOTED_BASE)}
    SELECT feature, step_no, 10 * n_inside > 9 * n_values AS reached, x_min, x_max, n_values,
        n_inside
    FROM intervals
"""

CLIPPED_CLASS_MEANS = f"""
    {_with_intervals(UNPIVOTED_TRAINING)}
    SELECT feature, churn, count(*) AS n_rows, avg(value) AS mean, missing_share
    FROM kept WHERE churn IN ('Yes', 'No') GROUP BY ALL
"""

CLASS_HISTOGRAMS = f"""
    {_with_intervals(UNPIVOTED_TRAINING)}
    SELECT feature, outcome AS churn, bin_no, n_bins, low, high, n_rows,
        n_rows / nullif(sum(n_rows) OVER (PARTITION BY feature, outcome), 0)
            / ((high - low) / n_bins) AS density
    FROM (
        SELECT feature, outcome, bin_no, n_bins, low, high,
            count(*) FILTER (churn = outcome) AS n_rows
        FROM (SELECT *, unnest(['Yes', 'No']) AS outcome FROM bins) GROUP BY ALL)
"""

CATEGORY_CLASS_RATES = f"""
    SELECT *, yes_count + no_count AS total, 100 * yes_count / total AS yes_percent,
        100 * no_count / total AS no_percent
    FROM {frequent_categories_sql(TRAINING_ROWS, BASE_CATEGORICAL)}
"""

CATEGORY_RATES_REBALANCED = f"""
    SELECT *, yes_count * 0.04864::DOUBLE AS yes_weighted,
        yes_weighted + no_count AS total_weighted,
        100 * yes_weighted / total_weighted AS yes_percent
    FROM {frequent_categories_sql("subscribers", SUBSCRIBER_CATEGORICAL)}
"""
