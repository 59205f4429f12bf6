"""Incremental jobs: streamed reports and the append-only fact load."""
