"""A warehouse goes on where an earlier process stopped."""

import os
import subprocess
import sys

from creditflow.sources.catalog import Warehouse, publish_table
from creditflow.sources.table_log import restore

#: Loads a landing folder and scores the day, then prints what the warehouse holds.
RUN = """
import sys
from pyspark.sql import SparkSession
from creditflow.plans.backlog import load_backlog
from creditflow.plans.scoring import score_and_publish
from creditflow.sources.catalog import Warehouse
import datetime as dt
folder, root, shared = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", shared).config("spark.sql.warehouse.dir", shared + "/default").getOrCreate())
result = load_backlog(spark, folder, Warehouse(root))
print("ROWS", sorted((str(r["run_date"]), r["feed"], r["status"], r["rows_loaded"]) for r in result.files.collect()))
"""


def _files(root):
    return sorted(os.path.join(at, f) for at, _, names in os.walk(f"{root}/work") for f in names if f.endswith(".parquet"))


def test_a_second_process_loads_nothing_again(tmp_path):
    landing, root = tmp_path / "landing", tmp_path / "warehouse"
    header = "loan_id,mem_id,latest_transaction_id,funded_amnt_inv,total_pymnt_rec,installment,last_pymnt_amnt,last_pymnt_d,next_pymnt_d,pymnt_method\n"
    for day in ("2024-01-01", "2024-01-02"):
        (landing / day).mkdir(parents=True)
        (landing / day / "loan_payment.csv").write_text(header + f"L1,M1,T{day},100,10,5,5,2024-01-01,,Card\n")

    def run():
        command = [sys.executable, "-c", RUN, str(landing), str(root), str(tmp_path / "shared")]
        done = subprocess.run(command, capture_output=True, text=True, timeout=300, check=False, cwd=os.getcwd())
        assert done.returncode == 0, done.stderr[-3000:]
        return next(line for line in done.stdout.splitlines() if line.startswith("ROWS"))

    first = run()
    loads = [f for f in _files(root) if "-loads" in f]
    assert loads and "('2024-01-02', 'loan_payment', 'completed', 1)" in first
    assert run() == first
    assert [f for f in _files(root) if "-loads" in f] == loads


def test_a_forgotten_table_is_restored_in_its_newest_version(spark):
    wh = Warehouse.scratch(spark, "test-restore")
    spark.sql(f"CREATE DATABASE `{wh.cooked_db}` LOCATION '{wh.root}/cooked'")
    for rows in (3, 5):
        publish_table(spark.range(rows), wh.cooked("t"), wh.cooked_path("t"))
    spark.sql(f"DROP TABLE {wh.cooked('t')}")
    assert restore(spark, wh.cooked_db) == ["t"]
    assert spark.table(wh.cooked("t")).count() == 5
