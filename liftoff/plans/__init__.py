"""Query plans: the typed launch projection, the reports and ingestion runs."""
