"""Fantasy-football draft analytics on Spark: boards, trends, box scores and accuracy."""

__version__ = "0.1.0"
