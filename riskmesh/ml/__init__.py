"""Severity models with Tweedie loss: splitting, encoding, training, scoring and explainability."""
