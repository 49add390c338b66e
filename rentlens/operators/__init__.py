"""DataFrame -> DataFrame transforms of the scoring pipeline."""
