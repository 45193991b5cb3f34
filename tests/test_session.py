"""Jobs run where only the program that starts them can import the package."""

import os
import subprocess
import sys
from pathlib import Path

import estatelens

PROGRAM = """
import sys
sys.path.insert(0, sys.argv[1])
from estatelens.plans.complexes import sales_status
from estatelens.session import local_session
print("rows", sales_status(local_session(2, 2), sys.argv[2]).count())
"""


def test_executors_get_the_package(data_root, tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    root = str(Path(estatelens.__file__).parent.parent)
    done = subprocess.run([sys.executable, "-c", PROGRAM, root, os.path.join(data_root, "sf0.001")], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert "rows " in done.stdout, done.stderr[-2000:]
