"""Built-in jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write data take an optional `output` directory. Reuse it to resume or rerun a job. If it is omitted, the job
writes to a new scratch directory. Where a job can be expressed in SQL, the equivalent query is stored alongside it.
"""
