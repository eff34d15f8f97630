"""DuckDB SQL for :mod:`churnlight.plans.extraction`."""

from churnlight.configs import load_packaged_config
from churnlight.plans.inputs_sql import (
    MODEL_CATEGORICAL,
    MODEL_NUMERIC,
    SCORING_ROWS,
    finite_or_null,
    try_parse_number,
)

DELIVERY_SCHEMA = load_packaged_config("deliveries").train_source.schema
CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

CLASSIFIED_LINES = f"""(
    SELECT file_name, line_text,
        CASE WHEN line_no = 1 OR line_text = '' THEN 'skipped'
            WHEN regexp_full_match(line_text, '{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{21}}') THEN 'kept'
            ELSE 'quarantined' END AS status,
        regexp_extract_all(line_text || ',', '({CSV_FIELD_PATTERN}),', 1)
            .list_transform(lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f))
            .list_transform(lambda f:
                if(f IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null'), NULL, f)) AS fields
    FROM subscriber_lines)"""


def _cast_field_sql(position: int, field_ddl: str) -> str:
    (name, data_type), expr = field_ddl.split(), f"fields[{position}]"
    if data_type in ("string", "double"):
        return f"{try_parse_number(expr) if data_type == 'double' else expr} AS {name}"
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}" if data_type == "date" else " *[+-]?[0-9]+ *"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {data_type}), NULL) AS {name}"


EXTRACT_FILE_JOB = f"""
    SELECT {", ".join(_cast_field_sql(*field) for field in enumerate(DELIVERY_SCHEMA.split(","), 1))}
    FROM {CLASSIFIED_LINES} WHERE status = 'kept'
"""

DELIVERY_QUARANTINE = f"""
    SELECT file_name, line_text FROM {CLASSIFIED_LINES} WHERE status = 'quarantined'
"""

EXTRACTED_FEATURES = ", ".join(
    [f"{finite_or_null(n)} AS {n}" for n in MODEL_NUMERIC] + MODEL_CATEGORICAL
)

EXTRACT_SCORE_JOB = f"""
    SELECT contract_id, full_dt, bpartner_id, {EXTRACTED_FEATURES} FROM {SCORING_ROWS}
"""

POPULATION_TABLE_REFRESH = """
    SELECT contract_id, full_dt, bpartner_id, churn FROM population_train
    WHERE churn IN ('Yes', 'No')
"""

POPULATION_JOIN_COVERAGE = " UNION ALL ".join(f"""
    SELECT '{join_type}' AS join_type, if(in_population, p.full_dt, b.full_dt) AS full_dt,
        count(*) AS n_rows,
        count(*) FILTER (in_population AND in_base) AS n_matched,
        count(*) FILTER (in_base IS NULL) AS n_population_only,
        count(*) FILTER (in_population IS NULL) AS n_base_only
    FROM (SELECT *, true AS in_population FROM population_train) p
    {join_type} JOIN (SELECT *, true AS in_base FROM contract_base) b
        ON p.contract_id = b.contract_id AND p.full_dt = b.full_dt
    GROUP BY ALL
    """ for join_type in ("inner", "left", "right", "full"))

POPULATION_RANGE_JOIN = """
    SELECT p.*, validfrom_dt, validto_dt, service_segment, optin_email
    FROM population_train p
    LEFT JOIN partner_slices s
        ON p.bpartner_id = s.bpartner_id AND full_dt BETWEEN validfrom_dt AND validto_dt
"""

POPULATION_HISTORY_JOIN = """
    SELECT p.contract_id, p.full_dt, b.full_dt AS state_dt, dun_level_lst,
        crm_bpa_complaint_lst12m_cnt, cac_paymentmode_inbound
    FROM population_score p
    LEFT JOIN contract_base b ON p.contract_id = b.contract_id AND p.full_dt > b.full_dt
"""

PARTNER_POPULATION_JOIN = """
    SELECT p.*, contract_id, product_cd, con_since_mon, con_consol_consumpt_estpyr
    FROM (
        SELECT DISTINCT bpartner_id, full_dt FROM population_train
        WHERE bpartner_id IS NOT NULL AND full_dt IS NOT NULL) p
    LEFT JOIN contract_base USING (bpartner_id, full_dt)
"""

COERCE_TOTAL_CHARGES = f"""
    SELECT subscriber_id, {try_parse_number("total_charges")} AS amount,
        amount IS NULL AND coalesce(trim(total_charges, ' '), '') <> '' AS lost
    FROM subscribers
"""
