"""tickflow: exchange price-tick ingest and analytics on Apache Spark.

Landed API responses become exact-decimal tick tables; an anomaly gate
judges each primary price against the last accepted one for its pair;
keyed writes keep the tick, reject, run and daily-bar tables consistent;
and analytics derive spreads, volatility and daily open/high/low/close bars.
Every operator is a DataFrame -> DataFrame function, so Catalyst plans it.
"""

__version__ = "0.1.0"
