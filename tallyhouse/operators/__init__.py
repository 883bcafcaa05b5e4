"""DataFrame transformations parameterized by column name.

Any key may be heavily skewed. The operators therefore pre-aggregate before shuffling, use window functions
only over partitions of bounded size, and structure joins so that Spark can split a hot key.
Temporary columns are prefixed with an underscore and never appear in the output.
"""
