"""Token counting, encoding and decoding, and token id storage."""
