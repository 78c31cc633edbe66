"""Models that predict missing catalog values. Each keeps a holdout set so it can be evaluated from its output."""
