"""Approximate statistics and trained models: ledger sketches, classification, forecasting and scoring."""
