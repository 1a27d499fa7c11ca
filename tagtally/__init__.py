"""Catch-sample estimation for tagged fish, as Spark jobs.

A sample of each catch is checked for tags. This library recounts the recovered fish, corrects
for missing snouts and tags, and derives the expansion factor: the number of tagged fish in the
catch that each recovery represents.
"""

__version__ = "0.1.0"
