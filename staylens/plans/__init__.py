"""Jobs: each reads the input tables from one folder and returns its result as a DataFrame."""
