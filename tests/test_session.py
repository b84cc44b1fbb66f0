import os
import subprocess
import sys
from pathlib import Path

import skylattice

PRINT_SETTINGS_SCRIPT = """
from skylattice.session import build_session

conf = build_session("settings", "local[1]").conf
print(conf.get("spark.sql.ui.explainMode"), conf.get("spark.sql.codegen.cache.maxEntries"))
"""


def test_spark_submit_conf_overrides_defaults():
    submit_args = "--conf spark.sql.ui.explainMode=cost pyspark-shell"
    result = subprocess.run(
        [sys.executable, "-c", PRINT_SETTINGS_SCRIPT],
        cwd=Path(skylattice.__file__).parents[1],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args},
        capture_output=True,
        check=True,
        text=True,
        timeout=300,
    )
    assert result.stdout.split()[-2:] == ["cost", "2000"]
