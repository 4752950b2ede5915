"""End-to-end plans: the batch, incremental runs, SQL views and ready-to-run jobs."""
