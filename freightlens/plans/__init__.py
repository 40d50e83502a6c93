"""Multi-step plans: curated-table ETL, the delay model, and whole jobs."""
