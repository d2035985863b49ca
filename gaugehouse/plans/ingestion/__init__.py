"""Message ingestion and publishing, including consumer shutdowns, restarts and upgrades."""
