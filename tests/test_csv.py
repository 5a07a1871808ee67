"""CSV deliveries. All records are made up; some are broken on purpose."""

from decimal import Decimal as D

import pytest

from grainline.datasets import TABLES
from grainline.sources.csv import read_csv

CUSTOMERS, LINES = TABLES["customers"], TABLES["order_items"]
HEADER = "customer_id,customer_name,email,country,signup_date\n"
RECORDS = [
    ('1,"Ana","a@example.test","FR","2023-01-10"', (1, "Ana", "a@example.test", "FR", "2023-01-10")),
    ('2," Zoé \\n, ""Z""\n\n","",,"x"', (2, ' Zoé \\n, "Z"\n\n', "", None, "x")),
    ('3,"a\nb","c\nd",,', (3, "a\nb", "c\nd", None, None)),
    (',plain,,,', (None, "plain", None, None, None)),
    ('4,"short","x"', None), ('5,"long",,,,"x"', None), ('A6,"Ben\nBen",,,', None), ('7.0,"Cleo",,,', None), ("", None),
]


def expected():
    return sorted([(*(values or (None,) * 5), None if values else text) for text, values in RECORDS], key=str)


@pytest.mark.parametrize("split_bytes", ["64", "7", "100000"])
def test_records_across_splits(spark, tmp_path, split_bytes):
    text = HEADER + "\n".join(text for text, _ in RECORDS) + "\n"
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = read_csv(spark, str(tmp_path), CUSTOMERS).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, rows), key=str) == sorted(expected() * 2, key=str)


def test_numbers_are_not_rounded_or_guessed(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(
        "order_item_id,order_id,product_id,quantity,unit_price\n1,2,3,4,5.50\n1,2,3,4,5.505\n1,2,3,4,\"5,50\"\n1,2,3,,\n")
    rows = sorted(map(tuple, read_csv(spark, str(tmp_path / "lines.csv"), LINES).collect()), key=str)
    none = (None,) * 5
    assert rows == sorted([(1, 2, 3, 4, D("5.50"), None), (*none, "1,2,3,4,5.505"), (*none, '1,2,3,4,"5,50"'),
                           (1, 2, 3, None, None, None)], key=str)
    (tmp_path / "none.csv").write_text(HEADER)
    assert read_csv(spark, str(tmp_path / "none.csv"), CUSTOMERS).count() == 0
