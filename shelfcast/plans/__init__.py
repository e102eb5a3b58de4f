"""Batch jobs.

Every job takes a SparkSession and the source table directory, and returns a DataFrame. Jobs that
write output also accept `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Reusing a directory overwrites or resumes the previous run.
"""
