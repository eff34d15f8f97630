-- The contracts and dates to score.
SELECT contract_id, full_dt, bpartner_id
FROM {population_score}
