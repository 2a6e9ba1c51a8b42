"""Every job and report, exposed as a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the read-only directory of input tables. A query that runs a job uses a fresh scratch
workspace and returns the job's output. To persist the results, call the job in ``chartverse.plans`` or
``chartverse.streaming`` with your own workspace.
"""
