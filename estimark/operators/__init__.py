"""Estimators: DataFrame in, DataFrame (or parameter-sized fit) out."""
