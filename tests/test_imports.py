"""Every module imports without a running Spark session (no columns built at import)."""

import subprocess
import sys

CODE = """
import importlib, pkgutil, landlens
for m in pkgutil.walk_packages(landlens.__path__, 'landlens.'):
    importlib.import_module(m.name)
"""


def test_modules_import_without_a_session():
    done = subprocess.run([sys.executable, "-c", CODE], capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
