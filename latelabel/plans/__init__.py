"""Whole jobs over a folder of tables: reports, training, scoring and backtests."""
