"""DataFrame-to-DataFrame operators: facts, baselines, signals, profiles and histories."""
