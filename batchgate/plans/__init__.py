"""Jobs over a load folder: each takes (spark, folder) and returns a DataFrame."""
