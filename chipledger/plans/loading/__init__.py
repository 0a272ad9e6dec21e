"""Jobs that initialize a registry and load data into it.

`target` is the registry directory. If it is omitted, the job does a trial run in a new directory
under `spark.checkpoint.dir`. The input data directory is never modified.
"""
