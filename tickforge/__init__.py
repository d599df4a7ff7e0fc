"""tickforge: a PySpark engine for daily equity signals and paper-trading analytics.

Price bars become technical indicators and next-day labels, tree classifiers are trained and
compared per symbol with MLlib, their scores become BUY/HOLD signals, exit and sizing rules turn
broker state into order intents, and the bot's run log is reported against a benchmark index.
Every step is a DataFrame operator keyed by symbol and account, so the same plans run on one
machine or a large cluster.
"""

__version__ = "0.1.0"
