"""Check that streaming jobs match the batch results regardless of how files arrive or where a run is interrupted."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom import cli
from riskloom.models.stored_logit import StoredLogit
from riskloom.operators.frames import aggregate
from riskloom.sources import files
from riskloom.sources.tables import MissingInputError
from riskloom.streaming.applications import read_application_scores
from riskloom.streaming.bureau_balance import balance_features_table
from riskloom.streaming.decisions import read_decisions
from riskloom.streaming.snapshots import SnapshotTable
from tests.support import assert_same_rows, to_pandas


@pytest.fixture
def deliver(spark, portfolio, tmp_path):
    """Return a helper that optionally writes a third of a table to the inbox, then runs a stream until caught up."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_stream(command, table, chunk_index, data=portfolio):
        if chunk_index is not None:
            rows = pq.read_table(f"{portfolio}/{table}.parquet")
            pq.write_table(
                rows.take(list(range(chunk_index, len(rows), 3))),
                inbox / f"{chunk_index}.parquet",
            )
        static_data_args = [] if command == "stream-payments" else ["--data", data]
        args = [
            command,
            "--inbox",
            str(inbox),
            "--output",
            f"{tmp_path}/out",
            *static_data_args,
        ]
        cli.run_command(spark, cli.build_parser().parse_args(args))

    return run_stream


@pytest.mark.parametrize(
    ("command", "table", "definition", "key"),
    [
        ("stream-balances", "bureau_balance", "bureau_balance_features", "sk_id_curr"),
        ("stream-payments", "installments_payments", "payment_checks", "due_period"),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, deliver, defined, tmp_path, monkeypatch, command, table, definition, key
):
    original_write_text = files.write_text

    def make_failing_writer(length):
        def write_then_fail(session, path, text):
            original_write_text(session, path, text[:length])
            raise OSError("the process died before Spark recorded the batch")

        return write_then_fail

    deliver(command, table, 0)
    for chunk_index, manifest_length in ((1, 20), (None, None)):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "write_text", make_failing_writer(manifest_length))
            deliver(command, table, chunk_index)
    deliver(command, table, 2)
    deliver(command, table, None)

    sink = (balance_features_table if command == "stream-balances" else SnapshotTable)(
        spark, tmp_path / "out"
    )
    assert sink.versions() == [1, 2]
    assert_same_rows(sink.read(), defined(definition), [key])


def test_small_batch_is_written_incrementally(spark, deliver, portfolio, tmp_path):
    def list_data_files():
        return set((tmp_path / "out" / "rows").rglob("*.parquet"))

    deliver("stream-balances", "bureau_balance", 0)
    files_before = list_data_files()
    bureau_ids = pq.read_table(
        f"{portfolio}/bureau.parquet", filters=[("sk_id_curr", ">", 0)]
    )["sk_id_bureau"]
    balances = pq.read_table(
        f"{portfolio}/bureau_balance.parquet",
        filters=[("sk_id_bureau", "in", bureau_ids)],
    )
    pq.write_table(balances[:1], tmp_path / "inbox" / "one.parquet")
    deliver("stream-balances", "bureau_balance", None)
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_before) > 100
        and files_before < list_data_files()
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows for path in list_data_files() - files_before
        )
        == 1
    )


def test_compaction_merges_similar_sized_layers_and_skips_large_layer(spark, tmp_path):
    table = SnapshotTable(
        spark, tmp_path, lambda df: aggregate(df, ["id"], {"n": "sum(n)"})
    )
    rows_per_file = {}
    for batch_id, key_range in enumerate(
        [(0, 5000), *((10 * i, 10 * i + 10) for i in range(8))]
    ):
        table.append(
            spark.range(*key_range, numPartitions=1).selectExpr("id", "1L AS n"),
            batch_id,
        )
        rows_per_file |= {
            path: pq.read_metadata(path).num_rows
            for path in tmp_path.rglob("*.parquet")
        }
    assert sum(rows_per_file.values()) == 5000 + 10 + 20 + 10 + 40 + 10 + 20 + 10 + 80
    assert dict(table.read().collect()) == {key: 1 + (key < 80) for key in range(5000)}


def test_streamed_applications_are_scored_exactly_once_and_match_training(
    spark, portfolio, defined, tmp_path
):
    def run_cli(*args):
        return cli.run_command(
            spark.newSession(),
            cli.build_parser().parse_args([*map(str, args), "--data", portfolio]),
        )

    def stream_chunk(index):
        for name in ("application_train", "application_test"):
            rows = pq.read_table(f"{portfolio}/{name}.parquet")
            rows = rows.select(
                [column for column in rows.column_names if column != "target"]
            )
            (tmp_path / "inbox" / name).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                rows.take(list(range(index, len(rows), 2))),
                tmp_path / "inbox" / name / f"{index}.parquet",
            )
        run_cli(
            "stream-applications",
            "--model",
            model_dir,
            "--inbox",
            tmp_path / "inbox",
            "--output",
            tmp_path / "out",
        )

    model_dir = tmp_path / "training" / "scoring_model"
    with pytest.raises(MissingInputError, match="no complete model"):
        stream_chunk(0)
    training_scores = to_pandas(run_cli("train", "--output", tmp_path / "training"))
    stream_chunk(0)
    # Simulate a crash after the batch was written but before Spark committed it to the checkpoint.
    for commit_file in (tmp_path / "out" / "progress" / "commits").iterdir():
        commit_file.unlink()
    stream_chunk(1)

    streamed_scores = to_pandas(read_application_scores(spark, f"{tmp_path}/out"))
    assert_same_rows(streamed_scores, training_scores[["sk_id_curr", "score"]])
    assert_same_rows(
        streamed_scores,
        defined("model_input_features")[["sk_id_curr", "ml_missing_count"]],
    )
    files.write_text(spark, f"{model_dir}/_MODEL.json", '{"intercept": -2.')
    with pytest.raises(MissingInputError, match="no complete model"):
        StoredLogit.load(spark, model_dir)


def test_decisions_are_appended_exactly_once_using_initial_cutoffs(
    spark, deliver, defined, sample_dir, tmp_path
):
    deliver("stream-decisions", "model_scores", 0)
    for chunk_index in (1, None, 2):
        deliver("stream-decisions", "model_scores", chunk_index, data=sample_dir)
    expected = defined("routed_decisions")
    assert expected.decision.nunique() == 4
    assert_same_rows(read_decisions(spark, f"{tmp_path}/out"), expected)
