"""Jobs. Every public job function takes (spark, warehouse_dir, **parameters) and returns a DataFrame."""
