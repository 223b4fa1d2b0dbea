"""Column-expression builders shared by the analyses."""
