"""DataFrame-in, DataFrame-out operators over impression logs."""
