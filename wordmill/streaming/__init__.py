"""Structured Streaming jobs with checkpointed progress and exactly-once output tables.

Each job takes a source folder of Parquet files (new files are new input), a checkpoint
folder and an output folder.  Output written by ``foreachBatch`` goes to one folder per
micro-batch id and is overwritten when a batch is replayed after a failure, so a stop and
restart neither loses nor repeats rows.
"""
