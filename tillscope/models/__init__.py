"""Models fitted to the sales table. Parameters that scale with the data are stored as DataFrames."""
