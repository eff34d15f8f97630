-- The training population before the test months.
SELECT contract_id, full_dt, bpartner_id, churn
FROM {population_train}
WHERE full_dt < DATE '2018-01-31'
