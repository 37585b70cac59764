"""What a process wrote for itself is gone when it ends."""

import os
import subprocess
import sys

SCRIPT = """
import os
from pyspark.sql import SparkSession
from stormlens.session import checkpoint_dir, materialise, stored
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate())
materialise(spark.range(5)).count(), stored(spark.range(5), "table").count()
assert any(name.startswith("rdd-") for name in os.listdir(checkpoint_dir(spark).removeprefix("file:")))
"""


def test_no_scratch_tables_stay_behind(scratch_dir):
    subprocess.run([sys.executable, "-c", SCRIPT], check=True, timeout=120,
                   env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path), "TMPDIR": scratch_dir})
    assert not [name for name in os.listdir(scratch_dir) if name.startswith("stormlens")]
