"""Whole jobs: the ETL run and one job per report, each reading a data root."""
