"""Alert analysis: rule tuning, topic reconciliation and enrichment."""
