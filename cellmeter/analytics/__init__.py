"""DataFrame transformations for billing, network planning and data quality reports."""
