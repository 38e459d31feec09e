"""pitchspark: soccer analytics as Spark DataFrame jobs.

Match, event and bookmaker tables go in; team and player metrics, pitch maps,
passing networks, form features, team ratings, goal and outcome models, model
diagnostics and betting backtests come out. Every operator is a
``DataFrame -> DataFrame`` transformation (or a Spark ML fit) that runs across
many competitions and seasons at once.
"""

__version__ = "0.1.0"
