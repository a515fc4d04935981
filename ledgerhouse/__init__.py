"""Retail-bank warehouse engine on Spark: ingest, stage, Data Vault, star schema, checks."""

__version__ = "0.1.0"
