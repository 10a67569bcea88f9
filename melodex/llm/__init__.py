"""Operators that turn raw web text into training data for language models.

Every operator takes and returns Spark DataFrames. Text work that SQL functions cannot
state runs in Arrow batches through the NumPy kernels of ``text``; tables that several
steps read are written once to the session's shared checkpoint folder.
"""
