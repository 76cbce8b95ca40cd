"""Named jobs. Each takes a SparkSession and a data folder with the input tables, and returns a DataFrame.

Jobs that write output use a new scratch folder and return the data read back from it, so the input is never modified.
To keep the output, call the underlying functions with your own folder.
"""
