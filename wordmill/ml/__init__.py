"""``pyspark.ml`` stages and model helpers."""
