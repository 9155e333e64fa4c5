"""Document quality filtering with heuristic rules and a language model."""
