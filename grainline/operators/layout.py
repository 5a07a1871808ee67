"""Clustered layout: rewrite a table so lookups and joins on a key read few files.

Rows are range-partitioned on the key, so each output file covers one
contiguous key range and every row of a key lands in exactly one file, then
sorted within the file. Parquet min/max statistics then let a filter or a
join on the key skip every file but one. This replaces the source's b-tree
indexes on foreign keys.
"""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.operators.numbering import number_rows
from grainline.sources import fs


def input_bytes(df: DataFrame) -> int:
    """Total size of the files ``df`` reads, asked for once per folder that holds any."""
    spark, sizes = df.sparkSession, {}
    for file in df.inputFiles():
        folder = file.rpartition("/")[0]
        if folder not in sizes:
            sizes[folder] = fs.sizes_in(spark, folder)
    return sum(sizes[file.rpartition("/")[0]].get(unquote(file.rpartition("/")[2]), 0) for file in df.inputFiles())


def write_clustered(df: DataFrame, key: str, path: str, files: int | None = None,
                    target_file_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Write ``df`` clustered by ``key`` to ``path``; return it read back.

    Without ``files``, the file count follows the input size, one file per
    ``target_file_bytes`` of input, and never below the shuffle partition
    count of the session.
    """
    spark = df.sparkSession
    if files is None:
        by_size = math.ceil(input_bytes(df) / target_file_bytes)
        files = max(by_size, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (df.repartitionByRange(files, key)
       .sortWithinPartitions(key)
       .write.mode("errorifexists")
       .option("maxRecordsPerFile", 0)
       .parquet(path))
    return spark.read.parquet(path)


def range_number(value: Column, borders: list, spread: Column) -> Column:
    """Which of the ranges between the sorted ``borders`` holds ``value``, from 0.

    A value so frequent that several borders fall on it takes as many ranges, and
    nulls take all; ``spread``, a hash of the row, deals them out."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value <= F.lit(borders[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    number = F.when(value.isNull(), F.pmod(spread, F.lit(len(borders) + 1)))
    for border in dict.fromkeys(borders):
        if (times := borders.count(border)) > 1:
            number = number.when(value == F.lit(border), borders.index(border) + F.pmod(spread, F.lit(times)))
    return number.otherwise(search(0, len(borders))).cast("int")


def write_tiled(df: DataFrame, keys: list[str], path: str, files: int) -> DataFrame:
    """Write ``df`` so that a lookup by any one of ``keys`` reads few files; return it
    read back.

    The values of each key are cut into ranges that hold equally many rows, and each
    file is one tile of the grid they form. With two keys and n files, a lookup by
    either reads about the square root of n. There are at least ``files`` tiles."""
    side = math.ceil(files ** (1 / len(keys)) - 1e-9)
    if side > 1:
        shares = [i / side for i in range(1, side)]
        borders = df.agg(*[F.percentile_approx(k, shares, 100 * side).alias(k) for k in keys]).first()
        spread, tile = F.xxhash64(*df.columns), F.lit(0)
        for key in keys:
            tile = tile * side + range_number(F.col(key), borders[key] or [], spread)
            # Each key gets a hash of its own, or rows spread by both would fill one diagonal.
            spread = F.xxhash64(spread)
        df = df.repartitionById(side ** len(keys), tile.cast("int"))
    else:
        df = df.coalesce(1)
    df.sortWithinPartitions(*keys).write.mode("errorifexists").option("maxRecordsPerFile", 0).parquet(path)
    return df.sparkSession.read.parquet(path)


def lookup_shares(df: DataFrame, keys: list[str]) -> dict[str, tuple[int, float | None]]:
    """For each key the number of files ``df`` reads and the share of them that a lookup
    of one value has to open, on average over the distinct values.

    A file has to be opened if the value lies between its smallest and largest. Distinct
    values are numbered in order, so the values that a file covers are a difference."""
    files = df.groupBy(F.input_file_name().alias("_file")).agg(
        *[f(k).alias(f"_{name}_{k}") for k in keys for name, f in (("low", F.min), ("high", F.max))]).checkpoint()
    n_files, found = files.count(), {}
    for key in keys:
        values = df.select(key).where(F.col(key).isNotNull()).distinct()
        placed = number_rows(values, [F.col(key)], out="_at").checkpoint()
        ends = [files.join(placed, F.col(f"_{end}_{key}") == F.col(key)).agg(F.sum("_at")).first()[0] for end in ("low", "high")]
        covering = files.where(F.col(f"_low_{key}").isNotNull()).count()
        n_values = placed.count()
        found[key] = n_files, (ends[1] - ends[0] + covering) / n_values / n_files if n_values else None
    return found
