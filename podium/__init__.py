"""podium: a Spark-native lakehouse for athletes and their competition results.

Raw loads land in a bronze layer, are cleaned into a silver layer and aggregated into
gold marts; report queries and Structured Streaming jobs work over the same model.
Everything is expressed with DataFrame and SQL operations so that Catalyst plans it.
"""

__version__ = "0.1.0"
