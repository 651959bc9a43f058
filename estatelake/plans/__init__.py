"""Jobs: each composes operators over the input tables of one folder, writes the
tables it owns and returns the resulting DataFrame. Every job takes
``(spark, data_dir)``."""
