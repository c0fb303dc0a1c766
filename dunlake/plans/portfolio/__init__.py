"""Portfolio-wide jobs: rosters, data quality checks and debtor analytics."""
