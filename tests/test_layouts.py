from collections import Counter

import pyarrow.parquet as pq

from grainline.datasets import TABLES
from grainline.operators.layout import lookup_shares, write_tiled
from grainline.plans.layouts import cluster_foreign_keys
from tests.compare import assert_same_rows


def opened(path, key):
    """Share of files to open per distinct value, from the files' own statistics."""
    ranges, values = [], set()
    for file in path.glob("*.parquet"):
        column = [v for v in pq.read_table(file)[key].to_pylist() if v is not None]
        ranges.append((min(column), max(column)) if column else None)
        values |= set(column)
    return len(ranges), sum(r is not None and r[0] <= v <= r[1] for v in values for r in ranges) / len(values) / len(ranges)


def test_either_key_opens_few_files_though_one_value_holds_a_third(spark, tmp_path):
    rows = [(i, 7 if i % 3 == 0 else i * 31 % 997, None if i % 2 else i * 17 % 501) for i in range(12_000)]
    rows += rows[:500]
    table = spark.createDataFrame(rows, "id long, a long, b long")
    copy = write_tiled(table, ["a", "b"], str(tmp_path / "t"), 20)
    assert Counter(map(tuple, copy.collect())) == Counter(rows)
    for key, (n_files, share) in lookup_shares(copy, ["a", "b"]).items():
        assert (n_files, round(share, 9)) == tuple(round(x, 9) for x in opened(tmp_path / "t", key))
        assert n_files >= 16 and share <= 0.5
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in (tmp_path / "t").glob("*.parquet")]
    assert max(sizes) < 4 * sum(sizes) / len(sizes)


def test_all_foreign_keys(spark, sf001, tmp_path):
    report = cluster_foreign_keys(spark, sf001, str(tmp_path)).collect()
    assert {(r.table_name, r.column_name) for r in report} == {
        (t.name, fk.column) for t in TABLES.values() for fk in t.foreign_keys}
    assert all(r.n_files >= 16 and r.read_share <= 0.5 for r in report if r.n_rows >= 10_000)
    for name in ("order_items", "categories"):
        assert_same_rows(spark.read.parquet(str(tmp_path / f"{name}.parquet")).collect(),
                         [tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").collect()])
