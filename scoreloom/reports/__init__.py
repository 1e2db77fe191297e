"""Data quality reports for the daily run and its inputs, and historical analyses."""
