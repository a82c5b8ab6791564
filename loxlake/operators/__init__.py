"""Table operators: pure DataFrame-to-DataFrame functions, grouped by subject."""
