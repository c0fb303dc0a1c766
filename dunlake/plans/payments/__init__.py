"""Payment file ingestion, the payment ledger, and recovery analysis by account, stage and call."""
