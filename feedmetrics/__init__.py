"""feedmetrics: engagement, hashtag, retail and text analytics on Spark.

``functions`` holds schemas and column expressions, ``operators`` the
DataFrame transforms, ``sources`` and ``sinks`` the readers and writers,
``plans`` the batch jobs and ``streaming`` the Structured Streaming jobs.
``python -m feedmetrics --help`` lists the command-line entry points.
"""
