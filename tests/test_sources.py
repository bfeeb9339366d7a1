import gzip

import pytest
from pyspark.sql.functions import col, lit

from freehold import schemas
from freehold.feeds import AGENTS, TRANSACTIONS
from freehold.operators.validation import accepted, rejected
from freehold.schemas import Table
from freehold.sources.delimited import read_landing_folder, screen_lines, split_fields
from freehold.sources.rosters import validate_rosters
from freehold.sources.run_log import logged_run
from freehold.sources.tables import read_table
from freehold.sources.warehouse import MAX_FOLDERS, BatchId, Warehouse
from freehold.trace.steps import summarize_roster_files
from tests.compare import assert_same_rows
from tests.rows import agent, to_delimited_text, frame, transaction, values

NUMBERS_TABLE = Table("numbers", {"id": "bigint"})
OTHER_TABLE = Table("others", {"id": "bigint"})
KEYED_TABLE = Table("keyed", {"value": "int", "id": "bigint"}, merge_keys=("id",))


def test_release_commits_tables_atomically(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(2))
    with pytest.raises(RuntimeError, match="midway"), warehouse.release() as release:
        release.replace_all(
            [(NUMBERS_TABLE, spark.range(5)), (OTHER_TABLE, spark.range(1))]
        )
        assert (
            release.read(NUMBERS_TABLE).count() == 5
            and warehouse.read(NUMBERS_TABLE).count() == 2
        )
        raise RuntimeError("midway")
    reopened = Warehouse(spark, warehouse.root)
    assert values(reopened.read(NUMBERS_TABLE), "id") == [0, 1]
    assert reopened.table_names() == ["numbers"]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    snapshot_df = warehouse.replace(NUMBERS_TABLE, spark.range(2))
    (old_folder,) = warehouse.folders(NUMBERS_TABLE)
    warehouse.replace(NUMBERS_TABLE, snapshot_df.withColumn("id", col("id") + 10))
    assert values(snapshot_df, "id") == [0, 1]
    assert values(warehouse.read(NUMBERS_TABLE), "id") == [10, 11]
    assert warehouse.superseded_folders() == [old_folder]


def test_ensure_creates_only_missing_tables(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(2))
    warehouse.ensure(NUMBERS_TABLE, OTHER_TABLE)
    assert warehouse.table_names() == ["numbers", "others"]
    assert (
        warehouse.read(NUMBERS_TABLE).count(),
        warehouse.read(OTHER_TABLE).dtypes,
    ) == (2, [("id", "bigint")])
    warehouse.ensure(NUMBERS_TABLE, recreate=True)
    assert warehouse.read(NUMBERS_TABLE).isEmpty()


def test_apply_once_is_idempotent(spark, warehouse):
    batch_ids = [
        BatchId("series", 0),
        BatchId("series", 1),
        BatchId("series", 0),
        BatchId("other"),
        BatchId("other"),
    ]
    applied = [
        warehouse.apply_once(
            batch_id, lambda release: release.append(NUMBERS_TABLE, spark.range(1))
        )
        for batch_id in batch_ids
    ]
    assert applied == [True, True, False, True, False]
    assert warehouse.read(NUMBERS_TABLE).count() == 3


def test_compaction_preserves_rows_and_is_visible_to_other_readers(spark, warehouse):
    reader = Warehouse(spark, warehouse.root)
    for batch_number in range(3):
        warehouse.apply_once(
            BatchId("series", batch_number),
            lambda release: release.append(NUMBERS_TABLE, spark.range(2)),
        )
    warehouse.compact(NUMBERS_TABLE)
    assert (
        len(reader.folders(NUMBERS_TABLE)),
        values(reader.read(NUMBERS_TABLE), "id"),
    ) == (1, [0, 0, 0, 1, 1, 1])


def test_control_file_is_never_overwritten(warehouse):
    warehouse.files.create_text("notes/first", "é")
    with pytest.raises(FileExistsError):
        warehouse.files.create_text("notes/first", "other")
    assert warehouse.files.read_text("notes/first") == "é"


def test_append_upserts_by_merge_key_and_auto_compacts_small_folders(spark, warehouse):
    warehouse.replace(KEYED_TABLE, spark.range(50_000).withColumn("value", lit(0)))
    (base_folder,), num_batches = warehouse.folders(KEYED_TABLE), MAX_FOLDERS + 2
    for batch_number in range(1, num_batches + 1):
        with warehouse.release() as release:
            release.append(
                KEYED_TABLE,
                spark.range(batch_number - 2, batch_number, numPartitions=1).withColumn(
                    "value", lit(batch_number)
                ),
            )
        assert (
            warehouse.folders(KEYED_TABLE)[0] == base_folder
            and len(warehouse.folders(KEYED_TABLE)) <= MAX_FOLDERS
        )
    expected = [*range(1, num_batches + 1), num_batches] + [0] * (50_000 - num_batches)
    assert values(warehouse.read_all()["keyed"], "value", by="id") == expected
    warehouse.compact(KEYED_TABLE)
    assert (
        len(warehouse.folders(KEYED_TABLE)) == 1
        and values(warehouse.read(KEYED_TABLE), "value", by="id") == expected
    )


def test_run_log_records_success_and_failure(warehouse):
    with logged_run(warehouse, "job") as run:
        run.rows_loaded = 12
    with pytest.raises(ValueError, match="broken"), logged_run(warehouse, "job"):
        raise ValueError("broken")
    log_df = warehouse.read(schemas.LOAD_LOG)
    assert values(log_df, "status", "rows_loaded", "error_message", by="log_id") == [
        ("RUNNING", None, None),
        ("SUCCESS", 12, None),
        ("RUNNING", None, None),
        ("FAILED", 0, "ValueError: broken"),
    ]
    (running_start, running_end), (success_start, success_end) = values(
        log_df, "run_start", "run_end", by="log_id"
    )[:2]
    assert running_end is None and running_start == success_start < success_end


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 700)
    file_contents = {
        "Transactions 1+é%.csv": "\r\n".join(
            f"line {number}" * (number % 4) for number in range(400)
        ),
        "old_agents.txt": "header\n\nlone\rreturn\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "listings.csv.gz").write_bytes(gzip.compress(b"one\ntwo"))

    expected = [
        ("listings", "listings.csv.gz", 1, "one"),
        ("listings", "listings.csv.gz", 2, "two"),
    ]
    for (name, text), feed in zip(
        file_contents.items(), ["transactions", "agents"], strict=True
    ):
        lines = text.replace("\r\n", "\n").removesuffix("\n").split("\n")
        expected += [
            (feed, name, line_no, line) for line_no, line in enumerate(lines, start=1)
        ]
    assert_same_rows(
        read_landing_folder(spark, str(tmp_path)).select(
            "feed", "file_name", "line_no", "line_text"
        ),
        expected,
    )


def test_same_named_files_are_distinguished_by_relative_path(spark, tmp_path):
    landing_dir = tmp_path / "agents inbox"
    for subfolder in ("north 1", "south"):
        (landing_dir / subfolder).mkdir(parents=True)
        (landing_dir / subfolder / "listings.csv").write_text(subfolder)
    assert values(
        read_landing_folder(spark, f"{landing_dir}/"), "file_name", "feed", "line_text"
    ) == [
        ("north 1/listings.csv", "listings", "north 1"),
        ("south/listings.csv", "listings", "south"),
    ]
    assert values(
        read_landing_folder(spark, str(landing_dir / "south/listings.csv")), "file_name"
    ) == ["listings.csv"]


def test_reads_windows_1252_encoded_files(spark, tmp_path):
    (tmp_path / "agents.txt").write_bytes(
        to_delimited_text(AGENTS, [agent(agent_name="Zoë Šal €")]).encode(
            "windows-1252"
        )
    )
    lines_df = read_landing_folder(spark, str(tmp_path), "windows-1252")
    assert values(
        split_fields(accepted(screen_lines(lines_df, AGENTS)), AGENTS), "agent_name"
    ) == ["Zoë Šal €"]


def test_lines_are_validated_by_field_count_and_length(spark):
    rows = [
        transaction(buyer_nationality="😀" * 50, payment_method=None),
        transaction(buyer_nationality="x" * 51),
        transaction(country_code="x" * 11),
        transaction(buyer_nationality='"a,b"', country_code="x" * 11),
    ]
    raw_lines = to_delimited_text(TRANSACTIONS, rows).split("\n")
    lines_df = frame(
        spark,
        schemas.LANDED_LINES,
        (
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(raw_lines, 1)
        ),
    )
    validated_df = screen_lines(lines_df, TRANSACTIONS)
    assert values(rejected(validated_df), "line_no", "reason") == [
        (3, "too_wide"),
        (4, "too_wide"),
        (5, "ragged"),
    ]
    assert values(
        split_fields(accepted(validated_df), TRANSACTIONS), *TRANSACTIONS.fields
    ) == [tuple(rows[0].values())]


def decode_roster(file_name: str, charset: str | None, content: bytes) -> list[tuple]:
    charset = "utf-8" if charset is None else charset.strip(" ").lower()
    try:
        text = content.decode(charset) if charset in ("utf-8", "windows-1252") else ""
    except UnicodeDecodeError:
        text = ""
    lines = enumerate(
        (line.split("|") for line in text.replace("\r\n", "\n").split("\n")), start=1
    )
    return [
        (file_name, line_no, *(field or None for field in fields))
        for line_no, fields in lines
        if line_no > 1 and len(fields) == 10
    ]


def test_rosters_match_python_reference_decoder(spark, data_dir):
    files_df = read_table(spark, data_dir, schemas.ROSTER_FILES)
    expected = [
        row
        for file in values(files_df, "file_name", "charset", "content")
        for row in decode_roster(*file)
    ]
    assert expected
    assert_same_rows(validate_rosters(files_df).accepted, expected)


def test_roster_encoding_edge_cases_are_decoded_or_quarantined(spark):
    text = to_delimited_text(
        AGENTS,
        [agent(agent_name="Zoë €", phone=None), agent(agency="a|b"), agent()],
        "\r\n",
    )
    files = [
        ("marked", None, text.encode("utf-8-sig")),
        ("western", " Windows-1252 ", text.removesuffix("\n").encode("windows-1252")),
        ("garbled", "windows-1252", text.encode()),
        ("not utf-8", "UTF-8", text.encode("windows-1252")),
        ("undefined byte", "windows-1252", b"\x81" + text.encode()),
        ("unknown", "ansi", text.encode()),
        ("empty", "UTF-8", b""),
    ]
    accepted_df, rejected_df = validate_rosters(
        spark.createDataFrame(files, "file_name string, charset string, content binary")
    )
    assert_same_rows(
        accepted_df, [row for file in files for row in decode_roster(*file)]
    )
    assert values(rejected_df, "file_name", "line_no", "reason") == [
        ("garbled", 3, "ragged"),
        ("marked", 3, "ragged"),
        ("not utf-8", None, "invalid_bytes"),
        ("undefined byte", None, "invalid_bytes"),
        ("unknown", None, "unknown_charset"),
        ("western", 3, "ragged"),
    ]


def test_roster_summary_has_one_row_per_file(spark):
    content = to_delimited_text(
        AGENTS, [agent(agent_name="Zoë"), agent(agency="a|b"), agent()]
    ).encode("windows-1252")
    files = [
        ("a", "windows-1252", content),
        ("b", None, content),
        ("c", "ansi", content),
        ("d", None, b""),
    ]
    summary_df = summarize_roster_files(
        spark.createDataFrame(files, "file_name string, charset string, content binary")
    )
    assert values(summary_df, *summary_df.columns) == [
        ("a", "windows-1252", 2, 1, None),
        ("b", None, 0, 0, "invalid_bytes"),
        ("c", "ansi", 0, 0, "unknown_charset"),
        ("d", None, 0, 0, None),
    ]
