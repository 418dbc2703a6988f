"""Run one report or job over an export folder and write its result as parquet.

    spark-submit turnstile/cli.py <name> <export folder> <output folder>

``<name>`` is any function of the ``turnstile.plans`` modules, for example
``revenue_by_method`` or ``nightly_membership_expiry``.
"""

from __future__ import annotations

import importlib
import pkgutil
import sys


def find_plan(name: str):
    """The ``(spark, root)`` function called ``name`` in the ``turnstile.plans`` modules."""
    import turnstile.plans as plans

    for mod in pkgutil.iter_modules(plans.__path__):
        fn = getattr(importlib.import_module(f"turnstile.plans.{mod.name}"), name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == f"turnstile.plans.{mod.name}":
            return fn
    raise SystemExit(f"no report or job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        print(__doc__)
        return 2
    name, root, out = args
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"turnstile-{name}").getOrCreate()
    find_plan(name)(spark, root).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
