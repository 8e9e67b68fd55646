"""Tests for the CLI, from loading a raw feed to querying the results."""

import pytest

from stintworks.cli import main
from tests.compare import collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def invoke(*arguments) -> tuple[int, str]:
        status = main([str(argument) for argument in arguments])
        return status, "".join(capsys.readouterr())

    return invoke


def test_feed_can_be_loaded_merged_published_and_queried(
    spark, run, sample_data, tmp_path
):
    stores_dir, merged_dir, published_dir = (
        tmp_path / name for name in ("stores", "merged", "text")
    )
    assert (
        run("load", sample_data, stores_dir, "--seasons", 2024, 2025, "--no-telemetry")[
            0
        ]
        == 0
    )
    assert run("merge", stores_dir, merged_dir)[0] == 0
    assert run("publish", merged_dir, "--folder", published_dir)[0] == 0

    results = []
    for store_dir in (stores_dir, merged_dir, published_dir):
        assert (
            run("--output", f"{store_dir}-answer", "cube", store_dir, "--by", "Team")[0]
            == 0
        )
        results.append(collect_sorted_rows(spark.read.parquet(f"{store_dir}-answer")))
    assert results[0] and results[0] == results[1] == results[2]

    status, output = run("audit", published_dir)
    assert status == 1 and "No Telemetry" in output


@pytest.mark.parametrize(
    "arguments, status, expected",
    [
        (
            ["podiums", "--pivot", "Year", "--slice", "Session", "Race"],
            0,
            "avg_finish_position",
        ),
        (["cube", "--by", "Year"], 0, "podiums"),
        (["cube", "--slice", "Year", "last"], 2, "Year takes numbers"),
        (["rules", "--support", "0.3", "--target", "Rainfall"], 0, "Rainfall: No"),
        (["rules", "--support", "1"], 1, "lower support"),
        (
            ["styles", "--segment", "Straights", "--slice", "Year", "2024"],
            0,
            "style_cluster",
        ),
        (["sql", "SELECT max(s2_time) AS slowest FROM fact_laps"], 0, "slowest"),
        (["sql", "SELECT DISTINCT marker_kind FROM track_markers"], 0, "marshal_light"),
        (["sql", "SELECT nonsense FROM laps"], 2, "UNRESOLVED_COLUMN"),
        (["audit-all"], 1, "failed_sessions"),
    ],
)
def test_command_output_and_exit_status(run, sample_data, arguments, status, expected):
    actual_status, output = run(arguments[0], sample_data, *arguments[1:])
    assert actual_status == status and expected in output


def test_saved_model_supports_single_and_streaming_inference(
    run, awkward_data, tmp_path
):
    model_path = tmp_path / "model"
    stream_command = (
        "stream",
        "pit-advice",
        awkward_data,
        tmp_path / "live",
        "--model",
        model_path,
    )
    assert run(*stream_command)[0] == 2
    status, output = run("pit", awkward_data, model_path, "--lap", 3, "--rain")
    assert status == 0 and "pit_probability" in output
    assert run(*stream_command)[0] == 0


def test_merge_reads_schema_from_file(spark, run, awkward_data, tmp_path):
    schema_path = tmp_path / "schema.json"
    command = ("merge", awkward_data, tmp_path / "merged")
    schema_path.write_text('[{"name": "teams", "key": "team_id"}]')
    assert run(*command, "--schema", schema_path)[0] == 2
    schema_path.write_text(
        '[{"name": "teams", "id_column": "team_id", "match_on": ["team_name"]}]'
    )
    assert run(*command, "--schema", schema_path)[0] == 0
    team_names = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/merged/teams"), "team_name"
    )
    source_df = spark.read.parquet(f"{awkward_data}/teams.parquet")
    assert team_names == collect_sorted_rows(source_df.select("team_name").distinct())
