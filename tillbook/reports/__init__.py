"""Read-only bookkeeping and audit reports on the sales lines and the journal."""
