"""Jobs that analyze the change feed or apply it to a registry.

`target` is the registry's directory; missing tables are initialized from the data directory.
Without a target, a job does a dry run in a new directory under `spark.checkpoint.dir`.
"""
