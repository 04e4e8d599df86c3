"""Registry of the jobs that have reference SQL: name -> (job function, DuckDB SQL).

The SQL constants live beside each job (``<NAME>_SQL`` in its module). Tests run both over the
same tables and compare the rows.
"""

from __future__ import annotations

from sluice.plans import bitemporal, checks, dictionary, dumps, history, ingest, merges, networks, refresh, reviews, serving_run
from sluice.streaming import gated_publish

_MODULES = (history, bitemporal, checks, ingest, merges, refresh, serving_run, dictionary, reviews, dumps, networks, gated_publish)


def reference_jobs() -> dict[str, tuple]:
    out = {}
    for mod in _MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    out[name] = (fn, getattr(mod, attr))
    return out


def reference_sql() -> dict[str, str]:
    return {name: sql for name, (_, sql) in reference_jobs().items()}
