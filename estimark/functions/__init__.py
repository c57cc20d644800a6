"""Scalar building blocks: distribution tails, hash-based uniforms, column helpers."""
