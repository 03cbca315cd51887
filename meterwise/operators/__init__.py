"""Row and table operators: normalization, dedup, loads, maintenance, checks."""
