import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from aisleseat.jobs.deliveries import DeliveryError
from aisleseat.jobs.itemset_store import ItemsetStore
from aisleseat.jobs.post_archive import PostArchive
from aisleseat.plans import ingest
from aisleseat.sources.exports import parse_order_files, parse_post_files, write_load
from aisleseat.sources.tables import LABELLED_POSTS, LANDED_FILES, read_table
from tests import brute_force
from tests.odd_tables import ORDER_HEADER
from tests.support import assert_same_rows, max_partition_size, table_rows, write_tables


def _make_order_file(file_id, text):
    values = (file_id, f"made-up-{file_id}.csv", datetime(2025, 4, 1), text)
    return dict(zip(LANDED_FILES.names, values))


def _make_order_export(file_id, lines):
    records = (f"{order},{product},1,0" for order, product in lines)
    return _make_order_file(file_id, "\n".join([ORDER_HEADER, *records]))


def test_post_csv_load_returns_valid_records(spark, data_dir):
    expected = [
        (file["file_id"], *post.values())
        for file in table_rows(data_dir, "post_files")
        for post in brute_force.accepted_posts(file["csv_text"])
    ]
    assert_same_rows(ingest.post_csv_load(spark, data_dir).collect(), expected)


def test_every_record_is_accepted_or_quarantined(spark, odd_dir, tmp_path):
    files = read_table(spark, odd_dir, "post_files")
    load = write_load(parse_post_files(files), f"{tmp_path}/load")
    rejected = load.quarantined.collect()
    counts = Counter(row.file_id for row in load.accepted.collect() + rejected)
    for file in table_rows(odd_dir, "post_files"):
        records = brute_force.csv_records(file["csv_text"])
        header_ok = records[:1] == [(LABELLED_POSTS.names, False)]
        assert counts[file["file_id"]] == (
            len(records) - 1 if header_ok else max(len(records), 1)
        )
    statuses = {row.status for row in rejected}
    assert statuses == {
        "bad_header",
        "unclosed_quote",
        "bad_width",
        "no_tweet_id",
        "bad_number",
    }
    assert ("bad_width", "1,2") in {(row.status, row.raw) for row in rejected}


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(spark):
    text = "\n".join(
        [ORDER_HEADER, *(f"{line_no},1,1,0" for line_no in range(2, 20_001))]
    )
    lines = parse_order_files(
        spark.createDataFrame([(1, "made-up.csv", None, text)], LANDED_FILES)
    )
    assert lines.where("order_id = record_no").count() == lines.count() == 19_999
    assert max_partition_size(lines) < 8000


def test_audit_counts_quality_issues_per_file(spark, data_dir):
    files = table_rows(data_dir, "post_files")
    expected = []
    for file in files:
        records = brute_force.csv_records(file["csv_text"])
        valid = [
            fields
            for fields, unclosed in records[1:]
            if len(fields) == 15 and not unclosed
        ]
        copies = [
            other["file_id"] for other in files if other["csv_text"] == file["csv_text"]
        ]
        expected.append(
            (
                file["file_id"],
                records[:1] == [(LABELLED_POSTS.names, False)],
                len(records[1:]),
                len(records[1:]) - len(valid),
                sum("\n" in "".join(fields) for fields in valid),
                sum(fields[10] == "" for fields in valid),
                min(copies) < file["file_id"],
            )
        )
    assert_same_rows(ingest.post_csv_audit(spark, data_dir).collect(), expected)


def test_daily_quality_counts_accepted_posts_per_file(spark, odd_dir):
    files = table_rows(odd_dir, "post_files")
    accepted = {
        f["file_id"]: len(brute_force.accepted_posts(f["csv_text"])) for f in files
    }
    rows = (
        ingest.daily_export_quality(spark, odd_dir)
        .where("export = 'post_files'")
        .collect()
    )
    assert {row.file_id: row.records - row.rejected for row in rows} == accepted


def test_daily_quality_flags_invalid_files_and_counts_only_data_records(
    spark, tmp_path
):
    texts = ["", ORDER_HEADER, f"{ORDER_HEADER}\n1,1,1,0", "a,b\n1,2"]
    texts.append(f"{ORDER_HEADER}\n1,1,1,0\n1,x,1,0\n,1,1,0\n,2,1,0")
    files = [_make_order_file(file_id, text) for file_id, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, {"order_files": files, "post_files": []})
    report = ingest.daily_export_quality(spark, data_dir)
    assert sorted(
        report.select("file_name", "fault", "records", "rejected").collect()
    ) == [
        ("made-up-0.csv", "empty", 0, 0),
        ("made-up-1.csv", None, 0, 0),
        ("made-up-2.csv", None, 1, 0),
        ("made-up-3.csv", "bad_header", 1, 1),
        ("made-up-4.csv", "no_order", 4, 3),
    ]
    assert {row[-4:] for row in report.collect()} == {(5, 3, 6, 4)}


def test_archive_round_trips_through_single_csv_file(spark, data_dir, tmp_path):
    loaded = ingest.post_archive_csv_transfer(spark, data_dir, store=f"{tmp_path}/out")
    posts = [post.values() for post in table_rows(data_dir, "airline_posts")]
    assert loaded.schema == LABELLED_POSTS
    assert_same_rows(
        loaded.collect(), [[None if x == "" else x for x in post] for post in posts]
    )
    (file,) = (tmp_path / "out").glob("part-*")
    records = brute_force.csv_records(file.read_bytes().decode())
    assert (
        records[0] == (LABELLED_POSTS.names, False) and len(records) == len(posts) + 1
    )


def _infer_type(values):
    if values and all(re.fullmatch("[+-]?[0-9]+", value) for value in values):
        for name, bits in [("int", 31), ("bigint", 63)]:
            if all(-(2**bits) <= int(value) < 2**bits for value in values):
                return name
    return (
        "double"
        if values and all(map(brute_force.DECIMAL.fullmatch, values))
        else "string"
    )


def test_types_are_inferred_per_file_and_column(spark, data_dir):
    expected = []
    for file in table_rows(data_dir, "post_files"):
        records = brute_force.csv_records(file["csv_text"])
        header = records[0][0] if records else []
        rows = [
            row
            for row, unclosed in records[1:]
            if len(row) == len(header) and not unclosed
        ]
        for index, name in enumerate(header):
            values = [row[index] for row in rows if row[index]]
            expected.append(
                (file["file_id"], index + 1, name, _infer_type(values), len(values))
            )
    assert_same_rows(ingest.csv_type_inference(spark, data_dir).collect(), expected)


def test_archive_upsert_keeps_latest_version_of_each_post(spark, data_dir):
    versions = defaultdict(list)
    for post in table_rows(data_dir, "airline_posts"):
        versions[post["tweet_id"]].append((0, None, post))
    files = sorted(
        table_rows(data_dir, "post_files"), key=lambda f: (f["landed_at"], f["file_id"])
    )
    for arrival_order, file in enumerate(files, start=1):
        for post in brute_force.accepted_posts(file["csv_text"]):
            versions[post["tweet_id"]].append((-arrival_order, file["file_id"], post))

    output_columns = [
        "airline",
        "airline_sentiment",
        "airline_sentiment_confidence",
        "text",
    ]

    def sort_key(version):
        recency_rank, _, post = version
        airline, label, confidence, text = (post[name] for name in output_columns)
        tiebreakers = [
            None if confidence is None else -confidence,
            label,
            airline,
            text,
        ]
        return recency_rank, [(value is None, value) for value in tiebreakers]

    expected = []
    for tweet_id, candidates in versions.items():
        _, file_id, post = min(candidates, key=sort_key)
        action = (
            "kept"
            if file_id is None
            else "updated" if candidates[0][0] == 0 else "inserted"
        )
        expected.append(
            (tweet_id, action, file_id, *(post[name] for name in output_columns))
        )
    assert_same_rows(ingest.post_archive_upsert(spark, data_dir).collect(), expected)


def test_archive_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    files = read_table(spark, odd_dir, "post_files")
    archives = []
    for deliveries in (
        [files],
        [files.where("file_id >= 2"), files.where("file_id < 2"), files],
    ):
        archive = PostArchive(spark, f"{tmp_path}/{len(archives)}")
        for delivery in deliveries:
            archive.seed(read_table(spark, odd_dir, "airline_posts"))
            archive.apply(delivery)
        archives.append(archive)
    bulk, incremental = archives
    assert_same_rows(incremental.read().collect(), bulk.read().collect())
    assert_same_rows(
        incremental.quarantine.read().collect(), bulk.quarantine.read().collect()
    )


def test_archive_rerun_without_new_files_writes_nothing(spark, odd_dir, tmp_path):
    first_rows = ingest.post_archive_upsert(
        spark, odd_dir, store=str(tmp_path)
    ).collect()
    paths_before = set(tmp_path.rglob("*"))
    rerun_rows = ingest.post_archive_upsert(
        spark, odd_dir, store=str(tmp_path)
    ).collect()
    assert_same_rows(rerun_rows, first_rows)
    assert set(tmp_path.rglob("*")) == paths_before


def test_file_added_between_runs_is_applied_as_next_delivery(spark, tmp_path):
    def run(*files, **options):
        write_tables(tmp_path, {"order_files": files})
        return sorted(
            ingest.incremental_itemsets(spark, str(tmp_path), **options).collect()
        )

    write_tables(tmp_path, {"order_lines": [{"order_id": 1, "product_id": 1}]})
    file1 = _make_order_export(1, [(2, 2)])
    file2 = _make_order_export(2, [(1, 2), (3, 2), (3, 7)])
    store = tmp_path / "store"
    assert run(file1, store=str(store)) == [("1", 1, 1, "kept"), ("2", 0, 1, "entered")]
    with pytest.raises(DeliveryError, match="with other files"):
        run(file1, file2, store=str(store), delivery=1)

    entered = {"1,2": 1, "2": 3, "2,7": 1, "7": 1}
    expected = [
        ("1", 1, 1, "kept"),
        *((name, 0, n, "entered") for name, n in entered.items()),
    ]
    assert run(file1, file2, store=str(store)) == expected
    paths_before = set(store.rglob("*"))
    assert run(file1, file2, store=str(store)) == expected
    assert set(store.rglob("*")) == paths_before


def test_interrupted_delivery_can_be_retried(spark, odd_dir, tmp_path, monkeypatch):
    lines, files = (
        read_table(spark, odd_dir, name) for name in ("order_lines", "order_files")
    )
    failing_store = ItemsetStore(spark, str(tmp_path))
    failing_store.seed(lines)
    monkeypatch.setattr(failing_store.itemsets, "replace", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_store.apply(files, delivery=1)

    store = ItemsetStore(spark, str(tmp_path))
    store.seed(lines)
    with pytest.raises(DeliveryError, match="does not follow"):
        store.apply(files, delivery=2)
    with pytest.raises(DeliveryError, match="are missing"):
        store.apply(files.where("file_id > 1"))
    store.apply(files, delivery=1)
    changes = store.changes_since(0)
    store.apply(files, delivery=1)
    assert_same_rows(store.changes_since(0).collect(), changes.collect())
    assert {row.status for row in changes.collect()} == {"entered", "left", "kept"}

    expected = brute_force.itemsets(
        [row.items for row in store.baskets.read().collect()], 0.005
    )
    assert {
        tuple(row.itemset): row.freq for row in store.itemsets.read().collect()
    } == expected
    current = changes.where(col("status") != "left").collect()
    assert {tuple(row.itemset): row.new_freq for row in current} == expected


def test_full_recompute_runs_only_after_enough_changes_accumulate(
    spark, tmp_path, monkeypatch
):
    """Products 1, 2 and 3 start in 200, 190 and 155 of 2,000 orders; minimum support is 10%."""
    product_expr = (
        "CASE WHEN id < 200 THEN 1L WHEN id < 390 THEN 2L WHEN id < 545 THEN 3L END"
    )
    store = ItemsetStore(spark, str(tmp_path), min_support=0.1)
    store.seed(
        spark.range(2000).selectExpr("id AS order_id", f"{product_expr} AS product_id")
    )
    mine_calls = []
    mine = store._mine
    monkeypatch.setattr(
        store, "_mine", lambda baskets: mine_calls.append(1) or mine(baskets)
    )

    def deliver(delivery, orders, product):
        text = "\n".join(
            [ORDER_HEADER, *(f"{order},{product},1,0" for order in orders)]
        )
        files = spark.createDataFrame(
            [(delivery, "made-up.csv", None, text)], LANDED_FILES
        )
        store.apply(files, delivery)
        return sorted(store.changes_since(delivery - 1).collect())

    assert deliver(1, range(1990, 2010), 2) == [
        ([1], 200, 200, "left"),
        ([2], 190, 210, "entered"),
    ]
    assert not mine_calls
    assert deliver(2, range(1000, 1050), 3) == [
        ([2], 210, 210, "kept"),
        ([3], 155, 205, "entered"),
    ]
    assert len(mine_calls) == 1

    # Product 4 first appears in a large delivery, which is mined separately from the history.
    assert deliver(3, range(1900, 2600), 4)[-1] == ([4], 0, 700, "entered")
    assert len(mine_calls) == 1
