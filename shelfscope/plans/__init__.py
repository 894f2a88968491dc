"""Jobs: each reads the tables it needs from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file or
folder per table, named ``<table>.parquet``.
"""
