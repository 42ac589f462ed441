"""Read-only reports, audits and backtests over events, logs, the topic and the registry."""
