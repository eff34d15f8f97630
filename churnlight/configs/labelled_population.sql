-- The training population without missing or misspelt outcomes.
SELECT contract_id, full_dt, bpartner_id, churn
FROM {population_train}
WHERE churn IN ('Yes', 'No')
