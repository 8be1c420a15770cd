"""Query plan helpers for large datasets: lineage truncation, skew handling and range-partitioned sorting."""
