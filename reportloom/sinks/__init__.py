"""Writers: upload CSV files, keyed table merges and per-run output folders."""
