"""DataFrame-to-DataFrame operators: cleaning, merging, quality checks and ranking."""
