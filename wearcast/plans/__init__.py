"""End-to-end jobs. Each takes a SparkSession and a data folder holding the
telemetry tables and returns a DataFrame; jobs that persist results write
them under the shared folder (see :mod:`wearcast.session`) and return what
they wrote."""
