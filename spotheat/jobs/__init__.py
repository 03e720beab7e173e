"""Batch jobs on a ``Warehouse``. Each publishes its tables atomically and is safe to rerun."""
