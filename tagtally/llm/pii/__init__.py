"""PII detection: find candidate spans by regex, score with boosted trees, filter by threshold."""
