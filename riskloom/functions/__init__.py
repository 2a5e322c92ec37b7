"""Scalar expression builders that return Spark SQL fragments, so they scale to hundreds of columns."""
