"""tickwise: market-quote analytics on Spark DataFrames.

One set of DataFrame-to-DataFrame operators serves tables and Structured
Streaming sources alike: decoding JSON quote snapshots, sliding-window moving
averages, gain and loss totals, a relative strength index, the most
profitable symbol per window, keyed means, word counts and keyless window
reductions.
"""

__version__ = "0.1.0"
