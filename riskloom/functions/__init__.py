"""Row-level helpers for SQL expressions, column selection and data cleaning."""
