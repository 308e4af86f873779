"""End-to-end jobs that read inputs, compose the operators and write to a ledger directory."""
