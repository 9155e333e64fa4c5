"""Audit checks for arithmetic errors, mismatches, missing data and duplicates in accounting records.

Unless documented otherwise, functions include both tiers and all duplicate rows, keep amounts in
the entity's local currency, and compare entities and aliases case-insensitively.
"""
