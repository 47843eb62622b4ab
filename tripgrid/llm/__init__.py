"""Operators for preparing language-model training text at scale.

Every operator takes DataFrames and returns DataFrames. Texts are read whole;
nulls, empty tables and repeated rows have a defined result that each
operator's docstring states.
"""
