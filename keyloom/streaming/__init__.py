"""Apply the batch operators to streams with exactly-once semantics."""
