"""marketlayers: a Spark-native market data store for daily bars and quotes.

Raw quotes and daily OHLCV bars land in a bronze layer, are cleaned into a silver layer and turned
into per-ticker rolling features in a gold layer. Everything is a DataFrame transformation or a
Spark job; nothing runs on a single machine.

Subpackages
-----------
functions   column expressions: payload parsing, contract rules, rounding
sources     readers with explicit schemas, flattening of wide vendor downloads
operators   DataFrame -> DataFrame steps: cleaning, features, signals, audits, loads
plans       jobs with side effects: catalog layers, table loads, gold refresh, named queries
streaming   Structured Streaming versions of the loads and of the gold and signal upkeep
"""

__version__ = "0.1.0"
