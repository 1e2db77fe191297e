"""The batch jobs of the daily run: key set, extract, export, delivery and labels."""
