"""Jobs that write: loads, the cleanse, the whole refresh, backfills and repairs.

A job takes the session, a ``source`` (a folder of Parquet tables, a store, or routed inputs) and a
``destination`` (a warehouse path or a destination object). Without a destination it makes a trial run in a
scratch warehouse. ``plans_sql`` states in DuckDB SQL what each job must return.
"""
