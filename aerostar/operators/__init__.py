"""DataFrame-to-DataFrame operators: cleaning, marts, star split, checks, loading and reports."""
