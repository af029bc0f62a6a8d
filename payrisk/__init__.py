"""payrisk: payment-risk analytics on Spark.

Validation, cleaning and profiling of transaction tables, risk features, a
distributed isolation forest and supervised classifiers, model evaluation and
tuning, Structured Streaming scoring with severity-graded alerts, and
monitoring KPIs -- all expressed as DataFrame transforms that run on the
executors.
"""

__version__ = "0.1.0"
