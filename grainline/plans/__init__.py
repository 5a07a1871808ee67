"""Named jobs. Each job takes a SparkSession and the folder holding the tables
and returns a lazy DataFrame; the DataFrame-level functions beside them take
DataFrames, so they also run on tables read any other way."""
