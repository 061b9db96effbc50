"""riskloom: card-transaction risk analytics on Spark.

The package turns landed card transactions into behavioural features,
scores them with business rules and models, trains and evaluates those
models, and reports on the decisions of a deployed scoring engine, in
batch and as Structured Streaming jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
