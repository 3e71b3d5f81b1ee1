"""Jobs over a data folder: each takes a SparkSession and the folder holding the tables."""
