"""DataFrame-in, DataFrame-out operators.  None creates a session or collects
a table; where a loop needs a decision (iterative alias walks, negative-sample
top-ups, the ALS grid) the driver sees only scalar counts or metrics."""
