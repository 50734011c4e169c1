"""Machine learning models and scores. Features are built with DataFrames and models are fitted with Spark ML."""
