"""DataFrame-to-DataFrame steps of the jobs. None of them collects rows to the Spark driver."""
