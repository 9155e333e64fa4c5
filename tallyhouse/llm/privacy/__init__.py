"""Detection and redaction of PII and credentials."""
