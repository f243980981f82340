"""wearcast: remaining-useful-life analytics for fleets of turbofan engines on Apache Spark.

The package turns run-to-failure telemetry into labelled, scaled training data,
fits and compares regressors of remaining life, and monitors engines in service,
all as DataFrame operators that run on a whole fleet at once.

Layout:

- ``sources``   readers for telemetry tables and delivered text files, and table sinks
- ``functions`` column expressions and skew-safe join and window building blocks
- ``operators`` profiling, labelling, features, models, evaluation and monitoring
- ``plans``     end-to-end jobs that read a data folder and return or write results
- ``streaming`` Structured Streaming jobs over the in-service feed
"""

__version__ = "0.1.0"
