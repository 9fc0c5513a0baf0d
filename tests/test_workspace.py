"""Intermediate tables go when their session ends; job outputs stay."""

from __future__ import annotations

import os
import subprocess
import sys
import time

SESSION = """
import sys
from pyspark.sql import SparkSession
from placerank.workspace import new_run_dir, written
folder = sys.argv[1]
spark = (
    SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
    .config("spark.checkpoint.dir", folder).config("spark.sql.warehouse.dir", folder + "/warehouse").getOrCreate()
)
assert written(spark.range(5), "between").count() == 5
spark.range(5).write.parquet(new_run_dir(spark, "output"))
"""


def test_intermediate_tables_end_with_the_session(tmp_path):
    subprocess.run([sys.executable, "-c", SESSION, str(tmp_path)], check=True, timeout=300)
    for _ in range(60):  # the JVM ends shortly after Python
        left = [name.rsplit("-", 1)[0] for name in os.listdir(tmp_path / "runs")]
        if "between" not in left:
            break
        time.sleep(0.5)
    assert left == ["output"]
