"""Feature encoding and model training, persistence, scoring and explainability."""
