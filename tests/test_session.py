"""The scratch folder: taken from the session, or made once when the session names none."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Runs in a fresh process whose Spark configuration folder is empty, so no
# spark.checkpoint.dir is preset and the fallback is exercised.
FALLBACK_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from folio.session import checkpoint_root, local_session, scratch_path
spark = local_session(cores=1)
first = checkpoint_root(spark)
second = checkpoint_root(spark)
a = scratch_path(spark, "run")
b = scratch_path(spark, "run")
print("SAME" if first == second else "DIFFERENT")
print("UNDER" if a.startswith(first) and b.startswith(first) else "OUTSIDE")
print("DISTINCT" if a != b else "REPEATED")
spark.stop()
"""


def test_session_setting_is_used(spark):
    from folio.session import checkpoint_root

    root = checkpoint_root(spark)
    assert root
    assert checkpoint_root(spark) == root


def test_fallback_folder_is_made_once_and_scratch_paths_are_new():
    empty_conf = tempfile.mkdtemp(prefix="folio-conf-")
    env = dict(os.environ, SPARK_CONF_DIR=empty_conf)
    out = subprocess.run(
        [sys.executable, "-c", FALLBACK_SCRIPT, REPO],
        env=env, capture_output=True, text=True, timeout=300, check=True,
    ).stdout.split()
    assert out[-3:] == ["SAME", "UNDER", "DISTINCT"]
