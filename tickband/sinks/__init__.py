"""Writers for alerts, documents and history, safe to retry."""
