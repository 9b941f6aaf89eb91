"""Parse, validate and maintain stored rules, and match them against logs.

A rule table is compiled into a matcher in a few DataFrame jobs: ``clauses`` flattens each JSON
query, ``language`` types and validates its leaves, ``steps`` normalizes them, and ``cells`` indexes
the rules by join key. ``matching`` joins logs to that index, and ``classify`` selects the winning
rule. The remaining modules build on these to load, version, audit and learn rules.
"""
