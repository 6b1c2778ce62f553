"""Operators that turn raw text and vectors into training data.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
them to a folder of tables.
"""
