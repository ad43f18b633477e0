"""The individual steps of a refresh, each runnable on its own against full source tables.

Use them to inspect intermediate results when a model row is wrong or missing. They call the same code as the
loads. ``steps_sql`` defines the expected output of each step in DuckDB SQL.
"""

import inspect

from tidemark.steps import batches, progress, selecting, shaping, validity, writing

# Step registry by name: every function in these modules whose first two parameters are spark and source.
STEPS = {
    name: step
    for module in (selecting, shaping, batches, writing, progress, validity)
    for name, step in inspect.getmembers(module, inspect.isfunction)
    if step.__module__ == module.__name__
    and list(inspect.signature(step).parameters)[:2] == ["spark", "source"]
}
