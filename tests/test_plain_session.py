"""Operators in a local session that has no checkpoint folder yet."""

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
from tastegraph.operators.correlation import random_user_pairs
from tastegraph.operators.similarity import exact_top_pairs, lsh_top_pairs
movies = spark.createDataFrame([(u, m) for u in range(5) for m in range(u, 5)], "user_id long, movie_id long")
assert exact_top_pairs(movies, 3).count() == lsh_top_pairs(movies, 3).count() == 3
assert random_user_pairs(movies.select("user_id"), 2).count() == 2
"""


def test_searches_prepare_their_own_folder(tmp_path):
    # An empty folder of settings, so that no default of the machine sets the folder.
    subprocess.run([sys.executable, "-c", SCRIPT], check=True, env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)})
