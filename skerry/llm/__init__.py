"""Operators for preparing language-model training data: tokenizing, packing,
near-duplicate search, line removal, redaction, quality rules and scoring.

Each operator takes a DataFrame with a ``text`` column and works on whole texts
of any length. ``skerry.llm.jobs`` applies them to a folder of tables. Nothing
outside this subpackage imports it."""
