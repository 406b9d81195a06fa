"""Readers and writers: input tables, the raw zone, history, state and the serving store."""
