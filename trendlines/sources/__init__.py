"""Reading the landed tables and the raw feed; writing ranking CSV files and text reports."""
