"""How the session deals shuffled rows to tasks and pages to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from boardtrend.session import once, prepare


def test_tasks_get_small_shares_of_a_large_shuffle(spark):
    prepare(spark)
    megabytes = 32
    numbers = [F.xxhash64("id", F.lit(n)).alias(f"n{n}") for n in range(8)]  # they don't compress
    rows = spark.range(megabytes * 2**20 // 64).select("id", *numbers).repartition("id")
    tasks = rows.groupBy(F.spark_partition_id()).agg(F.max(F.greatest(*rows.columns))).collect()
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_python_workers_get_a_few_megabytes_at_once(spark):
    prepare(spark)
    pages = spark.range(0, 640, 1, 1).select(F.repeat(F.lit("x"), 2**15).alias("html"))  # 20 MB in one task

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"pages": [batch.num_rows], "size": [batch.nbytes]})

    found = pages.mapInArrow(sizes, "pages long, size long").collect()
    assert sum(batch["pages"] for batch in found) == 640
    assert max(batch["size"] for batch in found) < 5 * 2**20


def test_duplicates_are_removed_without_sorting_whole_files(spark, capsys):
    rows = spark.range(100).selectExpr("id % 10 as key", "string(id % 10) as text")
    assert sorted(once(rows, "key").collect()) == [(n, str(n)) for n in range(10)]
    once(rows, "key").explain()
    before_dealing = capsys.readouterr().out.split("Exchange")[-1]
    assert "Sort" not in before_dealing
