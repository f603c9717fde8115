"""Text operators in a local session that has no checkpoint folder yet."""

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
from tastegraph.llm.quality_rules import apply_quality_rules
from tastegraph.llm.toxicity import fit_toxicity
docs = spark.createDataFrame([(1, "calm words"), (2, "more words")], "doc_id long, text string")
assert apply_quality_rules(docs).count() == 2
fit_toxicity(docs, spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int"))
"""


def test_text_operators_prepare_their_own_folder(tmp_path):
    # An empty folder of settings, so that no default of the machine sets the folder.
    subprocess.run([sys.executable, "-c", SCRIPT], check=True, env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)})
