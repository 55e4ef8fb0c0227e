"""Dataset-agnostic DataFrame operators. Column names must be plain identifiers."""
