"""Jobs: each reads the tables of a folder and returns the DataFrame of one analysis."""
