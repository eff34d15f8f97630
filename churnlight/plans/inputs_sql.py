"""Shared DuckDB SQL fragments, written for clarity rather than performance."""

from churnlight.configs import load_packaged_config

BASE_CATEGORICAL = (
    "prd_division_detail, cac_paymentmode_inbound, ova_provider_movein, mac_con_start_reason, "
    "cob_region, acx_bpa_heating_typ, product_cd, prd_name, prd_metertype, bpa_gender, "
    "cob_postcode, prd_supplystatus"
)
NON_FEATURE_COLUMNS = (
    "row_no, contract_id, full_dt, bpartner_id, churn, load_ts, con_movein_cleaned_dt"
)
BASE_NUMERIC = f"""COLUMNS(lambda name:
    NOT list_contains(string_split('{NON_FEATURE_COLUMNS}, {BASE_CATEGORICAL}', ', '), name))"""
SUBSCRIBER_CATEGORICAL = (
    "gender, partner, dependents, phone_service, multiple_lines, internet_service, "
    "online_security, online_backup, device_protection, tech_support, streaming_tv, "
    "streaming_movies, contract, paperless_billing, payment_method"
)
MODEL_FEATURES = load_packaged_config("contracts").features
MODEL_CATEGORICAL = [
    name for name in MODEL_FEATURES if name in BASE_CATEGORICAL.split(", ")
]
MODEL_NUMERIC = [name for name in MODEL_FEATURES if name not in MODEL_CATEGORICAL]

LABEL = "(churn IS NOT DISTINCT FROM 'Yes')::INT"
IS_TEST_MONTH = "coalesce(full_dt >= DATE '2018-01-31', false)"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr} END"


def try_parse_number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') THEN {finite_or_null(cast_expr)} END"


def round_to_four_decimals(expr: str) -> str:
    """Build SQL that rounds a value's shortest decimal form to four places, half to even."""
    scaled = f"({expr}::VARCHAR::DECIMAL(33, 24) * 10000)"
    is_even_tie = f"{scaled} - floor({scaled}) = 0.5 AND floor({scaled}) % 2 = 0"
    return f"(floor({scaled} + if({is_even_tie}, 0, 0.5))::DOUBLE / 10000)"


def joined(population_table: str) -> str:
    """Build a subquery that left joins a population to contract snapshots on ID and date."""
    return f"""(
        SELECT p.*, b.* EXCLUDE (contract_id, full_dt, bpartner_id)
        FROM {population_table} p
        LEFT JOIN contract_base b ON p.contract_id = b.contract_id AND p.full_dt = b.full_dt)"""


TRAINING_ROWS = joined("population_train")
SCORING_ROWS = joined("population_score")
TEST_ROWS = f"(FROM {TRAINING_ROWS} WHERE {IS_TEST_MONTH})"
SUBSCRIBERS = f"(SELECT * REPLACE ({try_parse_number('total_charges')} AS total_charges) FROM subscribers)"


def unpivot_numeric(
    relation: str, id_columns: str, features: str = BASE_NUMERIC
) -> str:
    """Build SQL that unpivots to ``id_columns``, feature and value (null unless finite)."""
    return f"""(
        SELECT {id_columns}, feature, {finite_or_null("value")} + 0 AS value
        FROM (SELECT {id_columns}, {features}::DOUBLE FROM {relation})
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE ({id_columns})))))"""


def unpivot_categories(
    relation: str, id_columns: str, features: str, fill_value: str
) -> str:
    """Build SQL that unpivots to ``id_columns``, feature and category (``fill_value`` if null)."""
    return f"""(
        SELECT {id_columns}, feature, coalesce(category, '{fill_value}') AS category
        FROM (SELECT {id_columns}, {features} FROM {relation})
        UNPIVOT INCLUDE NULLS (category FOR feature IN ({features})))"""


DEFINITIONS = """(
    FROM variable_dictionary
    QUALIFY row_number() OVER (PARTITION BY raw_var ORDER BY entry_no DESC) = 1)"""

MODEL_COLUMNS = """(
    SELECT *, split_part(abs_var, '§§', 1) AS raw_var,
        CASE WHEN contains(abs_var, '§§') THEN abs_var[instr(abs_var, '§§') + 2:] END AS category
    FROM model_columns)"""

SPLITS = f"(FROM model_nodes JOIN {MODEL_COLUMNS} USING (column_key))"


def with_models(relation: str) -> str:
    """Build a WITH clause that adds ``row_no`` to a relation and scores it with the stored models.

    It defines ``numbered``, ``encoded``, ``tree_scores``, ``linear_scores`` and ``contributions``.
    The Shapley formula is hard-coded for tree paths that split on at most three distinct columns.
    """
    numeric_sql = unpivot_numeric("numbered", "row_no", f"COLUMNS({MODEL_NUMERIC})")
    categorical_sql = unpivot_categories(
        "numbered", "row_no", ", ".join(MODEL_CATEGORICAL), "NaN"
    )
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {relation}),
    encoded AS (
        SELECT row_no, c.*, coalesce(value, -99999) AS encoded_value
        FROM {numeric_sql} JOIN {MODEL_COLUMNS} c ON abs_var = feature
        UNION ALL
        SELECT row_no, c.*, (c.category = r.category)::DOUBLE
        FROM {categorical_sql} r JOIN {MODEL_COLUMNS} c ON raw_var = feature),
    edges AS (
        SELECT child.node_key, parent.node_key AS parent_key, parent.column_key,
            if(child.node_key = parent.no_key, parent.threshold, '-inf') AS at_least,
            if(child.node_key = parent.yes_key, parent.threshold, 'inf') AS below,
            child.cover / parent.cover AS share
        FROM model_nodes child
        JOIN model_nodes parent ON child.node_key IN (parent.yes_key, parent.no_key)),
    ancestors AS (
        SELECT node_key AS leaf_key, node_key FROM model_nodes WHERE column_key = 'Leaf'
        UNION ALL
        SELECT leaf_key, parent_key FROM ancestors JOIN edges USING (node_key)),
    conditions AS (
        SELECT leaf_key, column_key, max(at_least) AS at_least, min(below) AS below,
            product(share) AS share,
            row_number() OVER (PARTITION BY leaf_key ORDER BY column_key) - 1 AS place
        FROM ancestors JOIN edges USING (node_key)
        GROUP BY leaf_key, column_key),
    leaves AS (
        SELECT node_key AS leaf_key, tree_no, node_no, leaf_value,
            cover / max(cover) OVER (PARTITION BY tree_no) AS share
        FROM model_nodes QUALIFY column_key = 'Leaf'),
    visits AS (
        SELECT row_no, leaf_key,
            [{_pivot_by_position("(encoded_value >= at_least AND encoded_value < below)::INT")}] AS follows,
            [{_pivot_by_position("share")}] AS shares
        FROM encoded JOIN conditions USING (column_key)
        GROUP BY row_no, leaf_key),
    tree_scores AS (
        SELECT *, 1 / (1 + exp(-margin)) AS probability
        FROM numbered JOIN (
            SELECT row_no, list_sum(list(leaf_value ORDER BY tree_no)) AS margin
            FROM (
                SELECT row_no, leaf_key FROM visits WHERE follows = [1, 1, 1]
                UNION ALL
                SELECT row_no, leaf_key FROM numbered JOIN leaves ON node_no = 0)
            JOIN leaves USING (leaf_key)
            GROUP BY row_no) USING (row_no)),
    linear_scores AS (
        SELECT *, 1 / (1 + exp(-margin)) AS probability
        FROM numbered JOIN (
            SELECT row_no, list_sum(list(linear_weight * encoded_value ORDER BY abs_var)) AS margin
            FROM encoded GROUP BY row_no) USING (row_no)),
    contributions AS (
        SELECT encoded.*, coalesce(contribution, 0) AS contribution
        FROM encoded LEFT JOIN (
            SELECT row_no, column_key,
                sum(leaf_value * (follows[i] - shares[i]) * (
                    shares[j] * shares[k] / 3 + follows[j] * follows[k] / 3
                    + follows[j] * shares[k] / 6 + shares[j] * follows[k] / 6)) AS contribution
            FROM visits JOIN leaves USING (leaf_key) JOIN (
                SELECT leaf_key, column_key,
                    place + 1 AS i, (place + 1) % 3 + 1 AS j, (place + 2) % 3 + 1 AS k
                FROM conditions) USING (leaf_key)
            GROUP BY row_no, column_key) USING (row_no, column_key))
    """


def _pivot_by_position(expr: str) -> str:
    return ", ".join(
        f"coalesce(max({expr}) FILTER (place = {position}), 1)" for position in range(3)
    )
