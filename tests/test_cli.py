import os

import pyarrow.parquet as pq

from grainline.__main__ import main
from tests.course_fixtures import BANK
from tests.fixtures import write_tables


def test_run_writes_a_job_result(spark, tiny, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "shop.customer_revenue", "--source", tiny, "--output", out]) == 0
    assert pq.read_table(out).num_rows == spark.read.parquet(out).count() > 0
    assert main(["run", "shop.no_such_job", "--source", tiny, "--output", str(tmp_path / "x")]) == 2


def test_load_exits_with_failure_on_dirty_data(spark, tiny, tmp_path):
    assert main(["load", "--source", tiny, "--warehouse", str(tmp_path / "wh"), "--dataset", "bank"]) == 1
    clean = write_tables(spark, str(tmp_path / "clean" / "bank"), BANK)
    assert os.path.isdir(clean)
    assert main(["load", "--source", str(tmp_path / "clean"), "--warehouse", str(tmp_path / "wh2"),
                 "--dataset", "bank"]) == 0
