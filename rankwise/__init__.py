"""rankwise: admission cutoff analytics on Spark.

The package turns raw yearly cutoff sheets into one cleaned table of mean
cutoff ranks per course code, recommends the most selective courses an
applicant's rank qualifies for (one applicant, a whole request table, or a
request stream), profiles the data, and trains and evaluates classifiers with
Spark MLlib.

Layout:

- ``sources``    reading the sheets, the request log and the category list
- ``functions``  column expressions (number parsing, text cleaning, matching)
- ``operators``  DataFrame-to-DataFrame building blocks
- ``plans``      named jobs of the form ``job(spark, data_dir) -> DataFrame``
- ``streaming``  Structured Streaming and incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
