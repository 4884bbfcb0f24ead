"""candela: market candle analytics on Spark.

Builds price candles from exchange data, derives technical indicators,
labels each candle by which price barrier it reaches first, splits series by
time, trains and evaluates MLlib classifiers, and scores and monitors them in
batch or on streams.  Every operator is a DataFrame-to-DataFrame function that
Catalyst plans; Python runs inside tasks only where Spark has no built-in
(the bias-adjusted exponential moving average).
"""

__all__ = ["__version__"]
__version__ = "0.4.0"
