"""Every library module imports without a running Spark session."""

import importlib
import pkgutil
import subprocess
import sys


def test_modules_import_without_a_session():
    code = ("import importlib, pkgutil, turnstile\n"
            "for m in pkgutil.walk_packages(turnstile.__path__, 'turnstile.'):\n"
            "    importlib.import_module(m.name)\n")
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
