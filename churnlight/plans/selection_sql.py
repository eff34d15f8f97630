"""DuckDB SQL for :mod:`churnlight.plans.selection`."""

from churnlight.plans.inputs_sql import (
    BASE_CATEGORICAL,
    IS_TEST_MONTH,
    MODEL_CATEGORICAL,
    SCORING_ROWS,
    SUBSCRIBER_CATEGORICAL,
    SUBSCRIBERS,
    unpivot_categories,
    finite_or_null,
    unpivot_numeric,
)
from churnlight.plans.profiling_sql import BASE_COLUMNS

NUMERIC_NAMES = f"""(
    SELECT feature, row_number() OVER () AS place FROM {BASE_COLUMNS} WHERE kind = 'numeric')"""

NUMBERED_BASE = "(SELECT row_number() OVER () AS row_no, * FROM contract_base)"

CORRELATION_MATRIX = f"""
    WITH cells AS MATERIALIZED (FROM {unpivot_numeric(NUMBERED_BASE, "row_no")})
    SELECT feature_a, feature_b, count(x) AS n_rows,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM (
        SELECT a.feature AS feature_a, b.feature AS feature_b,
            if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
        FROM cells a JOIN cells b USING (row_no))
    GROUP BY feature_a, feature_b
"""

IMPUTED_NUMERIC = ", ".join(
    f"coalesce({finite_or_null(name)}, -99999)::DOUBLE AS {name}"
    for name in ("senior_citizen", "monthly_charges", "total_charges")
)

IMPUTE_FEATURES = f"""
    SELECT subscriber_id, {IMPUTED_NUMERIC},
        coalesce(COLUMNS({SUBSCRIBER_CATEGORICAL.split(", ")}), 'NaN')
    FROM {SUBSCRIBERS}
"""


def _category_columns_sql(table: str, feature_cols: str, start_index: str) -> str:
    """Build a subquery that indexes the training months' categories from ``start_index``."""
    unpivoted_sql = unpivot_categories(
        f"(FROM {table} WHERE NOT {IS_TEST_MONTH})", "full_dt", feature_cols, "NaN"
    )
    order_by = f"list_position({feature_cols.split(', ')}, feature), category"
    return f"""(
        SELECT ({start_index} - 1 + row_number() OVER (ORDER BY {order_by}))::INT AS column_no, *
        FROM (SELECT DISTINCT feature, category FROM {unpivoted_sql}))"""


N_NUMERIC = f"(SELECT count(*) FROM {NUMERIC_NAMES})"

FEATURE_CATALOGUE = f"""
    SELECT (place - 1)::INT AS column_no, feature AS raw_var, NULL AS category, feature AS abs_var
    FROM {NUMERIC_NAMES}
    UNION ALL
    SELECT *, feature || '§§' || category
    FROM {_category_columns_sql("contract_base", BASE_CATEGORICAL, N_NUMERIC)}
"""

ONE_HOT_ENCODE = f"""
    WITH known AS {_category_columns_sql("subscribers", SUBSCRIBER_CATEGORICAL, "3")}
    SELECT subscriber_id, {IMPUTED_NUMERIC}, (SELECT 3 + count(*) FROM known)::INT AS width,
        coalesce(ones, []) AS ones
    FROM {SUBSCRIBERS} LEFT JOIN (
        SELECT subscriber_id, list(column_no ORDER BY column_no) AS ones
        FROM {unpivot_categories("subscribers", "subscriber_id", SUBSCRIBER_CATEGORICAL, "NaN")}
        JOIN known USING (feature, category)
        GROUP BY subscriber_id) USING (subscriber_id)
"""

UNSEEN_CATEGORIES = f"""
    SELECT feature, category, count(*) AS n_rows,
        count(*) / (SELECT count(*) FROM {SCORING_ROWS}) AS share
    FROM {unpivot_categories(SCORING_ROWS, "full_dt", ", ".join(MODEL_CATEGORICAL), "NaN")}
    WHERE feature || '§§' || category NOT IN (SELECT abs_var FROM model_columns)
    GROUP BY feature, category
"""
