import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error
from pyspark.sql.types import StructType

from aisleseat.sources import csv_files, csv_records
from aisleseat.sources.csv_files import MissingColumnsError, read_csv, write_csv
from aisleseat.sources.merge_table import MergeTable, merge_by_sum
from aisleseat.sources.storage import ensure_checkpoint_dir, new_work_dir
from aisleseat.sources.tables import (
    LABELLED_POSTS,
    ORDER_LINES,
    read_table,
    repartition_if_small,
)
from aisleseat.sources.text_files import write_report
from tests.support import assert_same_rows, max_partition_size, read_report_lines


def test_csv_round_trip_preserves_posts(spark, odd_dir, tmp_path):
    posts = read_table(spark, odd_dir, "airline_posts")
    write_csv(posts.repartition(3), f"{tmp_path}/csv")
    actual_df = read_csv(spark, f"{tmp_path}/csv", LABELLED_POSTS)
    assert actual_df.schema == LABELLED_POSTS
    assert_same_rows(actual_df.collect(), posts.replace("", None).collect())


def test_single_csv_file_is_written_in_parallel_without_shuffle(spark, tmp_path):
    context = spark.sparkContext
    df = spark.range(100, numPartitions=5).where("id >= 20")
    context.setLocalProperty("spark.jobGroup.id", "one-csv-file")
    try:
        path = Path(csv_files.write_csv_file(df, f"{tmp_path}/out"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    write_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup("one-csv-file")))
    assert [tracker.getStageInfo(stage).numTasks for stage in write_job.stageIds] == [5]
    assert path.read_text().splitlines() == ["id", *map(str, range(20, 100))]
    assert list(path.parent.glob("[!.]*")) == [path]
    with pytest.raises(FileExistsError):
        csv_files.write_csv_file(df, f"{tmp_path}/out")


def test_csv_columns_are_cast_by_name_or_inferred(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text("note,product_id,order_id\n1.5,7,1\n2,SKU-9,2\n")
    with pytest.raises(Exception, match="product_id must be bigint, but holds SKU-9"):
        read_csv(spark, str(path), ORDER_LINES).collect()
    typed_rows = read_csv(spark, str(path), ORDER_LINES, lenient=True).collect()
    assert sorted(typed_rows) == [("1.5", 7, 1), ("2", None, 2)]
    inferred_types = dict(read_csv(spark, str(path)).dtypes)
    assert inferred_types == {
        "note": "double",
        "product_id": "string",
        "order_id": "int",
    }
    with pytest.raises(MissingColumnsError, match="reordered"):
        read_csv(spark, str(path), ORDER_LINES, required=["order_id", "reordered"])


@pytest.mark.parametrize(("split_bytes", "line_end"), [(61, "\n"), (400, "\r\n")])
def test_single_file_is_parsed_in_parallel_regardless_of_split_boundaries(
    spark, tmp_path, configure, split_bytes, line_end
):
    """Synthetic fields mimic headers, records and quoting; one field spans many input splits."""
    rng = random.Random(split_bytes)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "é🙂",
        "id,a,b\n",
        "null",
        "#",
    ]
    fragments += ["\0", "\uffff"]
    rows = [
        (
            str(row_id),
            *("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in "ab"),
        )
        for row_id in range(120)
    ]
    rows[60] = ("60", 'far\n\n"too"\n' * 60, "long")
    path = tmp_path / "posts.csv"
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([("id", "a", "b"), *rows])
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    assert csv_records._read_chunks(spark, str(path)).rdd.getNumPartitions() > 5
    actual_df = read_csv(spark, str(path), StructType())
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    assert_same_rows(
        actual_df.collect(), [[field or None for field in row] for row in rows]
    )
    assert max_partition_size(actual_df) < len(rows) / 2


def test_malformed_quoting_matches_spark_multiline_reader(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "BYTES_PER_TASK", 1)
    monkeypatch.setattr(csv_records, "CHUNK_BYTES", 1)
    (tmp_path / "a.csv").write_text(
        '\nid,text\n1,a 5" screen\n\n2,"two\nlines"\n3\n4,x,extra\n'
    )
    (tmp_path / "b.csv").write_text('"id",text\n5,"a\n""b"""\n6,no line end')
    (tmp_path / "c.csv").write_text("")
    expected_df = spark.read.csv(str(tmp_path), header=True, multiLine=True, escape='"')
    assert_same_rows(
        read_csv(spark, str(tmp_path), StructType()).collect(), expected_df.collect()
    )
    assert read_csv(spark, str(tmp_path), StructType(), multiline=False).count() == 8

    (tmp_path / "d.csv").write_text("text,id\nswapped,7\n")
    with pytest.raises(csv_records.CsvError, match="one header"):
        read_csv(spark, str(tmp_path))


def test_report_is_written_in_order_and_never_overwritten(spark, tmp_path):
    lines = spark.range(50).select(
        (-col("id")).alias("line_no"), expr("string(id) AS line")
    )
    write_report(lines, f"{tmp_path}/report")
    with pytest.raises(FileExistsError):
        write_report(lines.limit(1), f"{tmp_path}/report")
    assert read_report_lines(tmp_path / "report") == [
        str(n) for n in reversed(range(50))
    ]


def test_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism + 1)
    assert repartition_if_small(partitioned_df) is partitioned_df
    assert (
        repartition_if_small(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_dir(spark, "trial")
    second = new_work_dir(spark, "trial")
    assert first != second
    assert ensure_checkpoint_dir(spark) in first


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


class TestMergeTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        schema = "id bigint, n bigint"
        return MergeTable(
            spark, str(tmp_path), schema, merge_by_sum(["id"], "n"), max_parts=2
        )

    @pytest.fixture
    def ones(self, spark):
        return lambda num_keys: spark.range(num_keys, numPartitions=1).withColumn(
            "n", lit(1)
        )

    def test_new_table_is_empty(self, table):
        assert table.read().collect() == []
        assert table.next_version() == 0

    def test_upsert_is_idempotent_even_after_compaction(self, table, ones):
        for version in range(5):
            table.upsert(ones(version + 1), version)
            table.upsert(ones(version + 1), version)
        assert dict(table.read().collect()) == {0: 5, 1: 4, 2: 3, 3: 2, 4: 1}
        assert dict(table.read(before=4).collect()) == {0: 4, 1: 3, 2: 2, 3: 1}
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2

    def test_failed_write_is_not_committed(self, table, ones):
        table.upsert(ones(1), 0)
        with pytest.raises(Exception, match="made-up failure"):
            table.upsert(ones(1).withColumn("n", raise_error("made-up failure")), 1)
        assert table.next_version() == 1
        table.upsert(ones(1), 1)
        assert table.read().collect() == [(0, 2)]

    def test_replace_supersedes_all_earlier_versions(self, table, ones):
        table.upsert(ones(3), 0)
        table.replace(ones(1), 1)
        table.upsert(ones(2), 2)
        assert dict(table.read().collect()) == {0: 2, 1: 1}

    def test_compaction_does_not_rewrite_large_part(self, table, ones):
        table.upsert(ones(50_000), 0)
        large_part_files = set(table.read().inputFiles())
        for version in (1, 2, 3):
            table.upsert(ones(2), version)
        assert large_part_files < set(table.read().inputFiles())

    def test_superseded_parts_are_listed_but_not_deleted(self, table, ones):
        for version in range(4):
            table.upsert(ones(1), version)
        table.compact()
        active_files = table.read().inputFiles() + table.read(before=3).inputFiles()
        assert table.read().collect() == [(0, 4)]
        assert table.superseded()
        for path in table.superseded():
            assert Path(path).exists()
            assert not any(path in file for file in active_files)
