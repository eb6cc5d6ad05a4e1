"""Jobs: read the stored tables of a data folder and compose operators into report tables.

Every job takes ``(spark, data_dir)`` plus its own parameters and returns a
DataFrame without collecting it, so the caller decides where it is written.
"""
