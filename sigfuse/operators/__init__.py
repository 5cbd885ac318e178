"""Sequence operators expressed as Spark window, aggregate and join plans."""
