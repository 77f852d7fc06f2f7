"""Session settings: an overwrite leaves no old partition, and no checkpoint folder is needed beforehand."""

import os
import subprocess
import sys


def test_overwrite_replaces_every_partition(spark, scratch_dir):
    path = os.path.join(scratch_dir, "carriers")
    for states in (["FL", "CA"], ["FL"]):
        spark.createDataFrame([(s, 1) for s in states], "state string, n int").write.mode("overwrite").partitionBy(
            "state").parquet(path)
    assert [r["state"] for r in spark.read.parquet(path).collect()] == ["FL"]


def test_plain_session_makes_its_own_checkpoint_folder():
    code = ("from lienlens.session import build_session, new_work_dir\n"
            "spark = build_session('local[1]')\n"
            "assert spark.range(3).checkpoint().count() == 3 and new_work_dir(spark, 'x')\n"
            "assert spark.conf.get('spark.sql.shuffle.partitions') == '200'")
    environment = {k: v for k, v in os.environ.items() if k != "SPARK_CONF_DIR"}
    subprocess.run([sys.executable, "-c", code], check=True, env=environment, timeout=120)
