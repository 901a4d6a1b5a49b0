"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface; :mod:`wordmill.llm.jobs` applies them to
the tables of a data folder.  Nothing else in the library imports this subpackage.
"""
