"""Column expressions, joins and array helpers shared by the corpus operators."""
