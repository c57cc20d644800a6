"""Readers with declared schemas, and the cleaning jobs that turn raw tables into analysis tables."""
