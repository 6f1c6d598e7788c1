"""Whole jobs over a folder of landing tables. Each ``run_*`` function takes (spark, data_dir)."""
