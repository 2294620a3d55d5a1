"""Job entry points. Each takes a Spark session and an input directory, and returns a DataFrame.

Jobs that write files also take ``output_dir`` and write to a subdirectory named after the job.
Without ``output_dir``, they write to scratch space under ``spark.checkpoint.dir``.
"""
