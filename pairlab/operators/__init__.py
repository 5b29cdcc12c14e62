"""DataFrame-to-DataFrame building blocks of the dataset build, splits,
scaling, scoring, run-history analysis, profiling and model fitting."""
