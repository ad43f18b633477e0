"""The marketing data model: table definitions, source-to-model transformations and approval filtering.

A campaign has tactics and a tactic has versions. A version has links and treatment assignments, and
references an offer through its module and content group.
"""
