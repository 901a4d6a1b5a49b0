"""Readers that turn raw line tables or text files into typed rows.

Each parser returns a :class:`Parsed` pair: the valid rows and a quarantine table that keeps
every rejected line with a reason, so that valid plus rejected rows equal the input rows.
:mod:`wordmill.sources.files` reads files directly: text lines (also as a numbered line
table), delimited text, LIBSVM, and XML page records.
"""

from wordmill.sources.parsed import Parsed

__all__ = ["Parsed"]
