"""DuckDB SQL for :mod:`churnlight.plans.sampling`."""

from churnlight.plans.inputs_sql import IS_TEST_MONTH, LABEL

CLASS_WEIGHTS = f"""
    SELECT contract_id, full_dt, churn, {LABEL} AS label,
        if(label = 1, 0.04864, 1)::DOUBLE AS weight
    FROM population_train
"""

SPLIT_TEMPORAL = f"""
    SELECT contract_id, full_dt, churn, if({IS_TEST_MONTH}, 'test', 'train') AS split_name,
        count(*) OVER (PARTITION BY split_name) AS split_rows
    FROM population_train
"""

STRATIFIED_FOLDS = f"""
    SELECT subscriber_id, {LABEL} AS label,
        (ntile(5) OVER (PARTITION BY label ORDER BY subscriber_id) - 1)::INT AS fold
    FROM subscribers
"""
