"""Jobs over a landing root: each takes ``(spark, root)`` and returns a DataFrame."""
