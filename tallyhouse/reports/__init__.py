"""Analyst views and management reports built on the consolidated accounting tables.

Unless documented otherwise, functions include both tiers and all duplicate rows, as the views do, and
match entity names case-insensitively. Functions that take converted rows expect the
`amount_converted` column supplied by a warehouse or `Rates.convert`.
"""
