"""DataFrame-in, DataFrame-out operators: reports and set-based table changes."""
