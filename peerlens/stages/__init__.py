"""Feature, model and ensemble ``pyspark.ml`` stages that can be chained, tuned and saved."""
