"""Output sinks: warehouse tables, keyed tables, the ledger, CSV exports and databases."""
