"""Batch jobs that read and write storage. Jobs that append to or overwrite a table are safe to retry on failure."""
