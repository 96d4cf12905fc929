"""Batch jobs that write the warehouse tables. All are idempotent and safe to rerun after an interruption."""
