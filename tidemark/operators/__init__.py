"""DataFrame operators: profiling, merging, summaries and exact metrics."""
