"""DuckDB SQL for :mod:`churnlight.plans.streams`: the batch equivalent of each streaming query."""

from churnlight.plans.evaluation_sql import WITH_BACKTEST
from churnlight.plans.extraction_sql import CLASSIFIED_LINES
from churnlight.plans.inputs_sql import SUBSCRIBER_CATEGORICAL, try_parse_number
from churnlight.plans.profiling_sql import UNPIVOTED_BASE, frequent_categories_sql
from churnlight.plans.scoring_sql import SCORE_JOB

STREAM_FILE_EXTRACT = f"""
    SELECT file_name, count(*) FILTER (status = 'skipped') AS n_skipped,
        count(*) FILTER (status = 'quarantined') AS n_quarantined,
        count(*) FILTER (status = 'kept') AS n_kept,
        count(*) FILTER (status = 'kept' AND {try_parse_number("fields[21]")} IS NULL) AS n_total_missing,
        count(*) FILTER (status = 'kept' AND fields[22] = 'Yes') AS n_yes
    FROM {CLASSIFIED_LINES} GROUP BY file_name
"""

STREAM_SCORING = SCORE_JOB

STREAM_CATEGORY_RATES = f"""
    SELECT *, 100 * yes_count / (yes_count + no_count) AS yes_percent
    FROM {frequent_categories_sql("subscribers", SUBSCRIBER_CATEGORICAL)}
"""

STREAM_NUMERIC_STATS = f"""
    SELECT full_dt, feature, count(value) AS n_values, avg((value IS NULL)::INT) AS missing_share,
        avg(value) AS mean, stddev_samp(value) AS std
    FROM {UNPIVOTED_BASE} GROUP BY full_dt, feature
"""

STREAM_CONFUSION_BY_DATE = f"""
    {WITH_BACKTEST}
    SELECT score_name, full_dt,
        count(*) FILTER (label = 1 AND score > 0.5) AS tp,
        count(*) FILTER (label = 0 AND score > 0.5) AS fp,
        count(*) FILTER (label = 1 AND score <= 0.5) AS fn,
        count(*) FILTER (label = 0 AND score <= 0.5) AS tn,
        (tp + tn) / count(*) AS accuracy
    FROM scored GROUP BY score_name, full_dt
"""
