"""DataFrame-to-DataFrame operators of both workloads."""
