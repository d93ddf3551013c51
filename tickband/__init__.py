"""tickband: a Spark-native engine for market price-tick signals.

Ticks arrive as comma-separated messages on a topic. Each tick is scored
against a confidence band (mean plus or minus z standard deviations) built
from the most recent stored prices of its ticker, and ticks that reach or
cross the band become SELL or BUY signals, alerts and stored price
documents. All row-level work runs as Spark DataFrame plans, in batch
backtests and in Structured Streaming alike.
"""

from tickband.config import Defaults

__all__ = ["Defaults"]
