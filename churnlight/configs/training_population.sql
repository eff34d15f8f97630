-- The contracts and dates to learn from, with the outcome that was seen later.
SELECT contract_id, full_dt, bpartner_id, churn
FROM {population_train}
