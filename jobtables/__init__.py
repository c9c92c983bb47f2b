"""jobtables: Spark jobs for table loading and job-vacancy analytics.

Two families of work live here:

* table loading: delimited text files exposed as typed tables, copies in five
  storage formats, partitioned tables with incremental loads, and rows piped
  through external scripts;
* vacancy analytics: stored search and detail responses of a job-vacancy
  service normalised into one analysis table, salary statistics, seniority
  grades, text cleaning and a grade classifier.

Everything is expressed with DataFrames, Spark SQL, Structured Streaming and
MLlib so that the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
