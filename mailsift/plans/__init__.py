"""Jobs, each a function of (spark, base_dir) returning a DataFrame."""
