"""PySpark analytics for a social network's profiles, friendships and page-access log."""

__version__ = "0.1.0"
