"""Jobs that modify persisted state: loads, backfills and history table updates."""
