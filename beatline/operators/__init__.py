"""DataFrame operators: feed scans, reconciliation, analytics and diagnostics."""
