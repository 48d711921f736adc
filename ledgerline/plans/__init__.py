"""Jobs and reports built from the operators.  Each public job takes a Spark
session and the folder holding the input tables, and returns a DataFrame."""
