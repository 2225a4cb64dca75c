"""Data quality audits of the mart inputs: rejected records, anomalies that pass cleaning, and missing data."""
