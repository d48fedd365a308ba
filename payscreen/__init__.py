"""payscreen: card-payment screening on Apache Spark.

Decodes versioned transaction messages, checks them against their schema
contract, computes per-customer and per-card activity over event-time
windows, applies amount, velocity, card-window and audit-sampling rules to
give each transaction a verdict, a reason and a risk score, and routes the
results to a date-partitioned Parquet lake and to alert outputs.  Every
operator is a ``DataFrame -> DataFrame`` function that runs unchanged on
batch tables; the streaming module wires the same operators to Structured
Streaming sources and sinks.
"""

__version__ = "0.1.0"
