"""Idempotent batch jobs that read tables from a ``source`` store and write tables to an ``output`` store."""
