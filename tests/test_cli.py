import json
import re
from pathlib import Path

import pytest

from cartcast.cli import main
from cartcast.plans import named_queries


@pytest.fixture
def run(spark, sample_dir, output, capsys):
    def run_command(*arguments: str) -> dict:
        assert main([*arguments, "--data", sample_dir, "--output", output.path]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def test_train_predict_serve_and_monitor_end_to_end(spark, run, output):
    version = run("train", "--release-tag", "trial")["model_version"]
    scoring = run(
        "predict", "--models", f"{output}/models", "--model-version", str(version)
    )
    assert scoring["model_version"] == version
    assert run("rescore")["rescored"] == 0
    run("serve", "--serving", f"{output}/serving", "--top", "3")
    responses_df = spark.read.json(f"{output}/answers/accepted")
    assert {row["count"] for row in responses_df.collect()} == {3}
    assert run("monitor", "--snapshots", scoring["snapshot"])["snapshots"] == 1
    assert run("archive", "--snapshots", scoring["snapshot"])["archived_runs"] == 1
    replaced = run("replace-serving", "--snapshots", f"{output}/archive")
    assert (replaced["rows_written"], replaced["rows_deleted"]) == (
        scoring["rows_written"],
        0,
    )


@pytest.mark.parametrize(
    ("arguments", "written"),
    [
        (["score-versions", "--model-version", "3"], "scores/version-3"),
        (["serve-filtered"], "filtered_answers/accepted"),
        (["ingest-events"], "events"),
        (["ingest-logs"], "logs"),
        (["metrics", "--format", "text"], "metrics"),
        (["stream", "error-rate"], "hours"),
        (["query", "price_quartiles"], ""),
    ],
)
def test_commands_write_their_output(run, output, arguments, written):
    run(*arguments)
    assert (output / written).children()


def test_failed_job_returns_nonzero_exit_code(spark, sample_dir, output, capsys):
    assert (
        main(["predict", "--strict", "--data", sample_dir, "--output", output.path])
        == 1
    )
    assert "strict mode" in capsys.readouterr().err
    assert main(["predict", "--output", output.path]) == 1
    assert main(["predict", "--data", f"{output}/absent", "--output", output.path]) == 1


@pytest.mark.parametrize(
    "arguments",
    ["metrics --format xml", "serve --top 0", "cycle --name ../other", "query unknown"],
)
def test_invalid_options_are_usage_errors(arguments):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments.split(), "--output", "unused"])


def test_query_docs_are_up_to_date():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    documented_queries = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", page, re.MULTILINE)
    )
    assert documented_queries == {
        name: query.__doc__ for name, query in named_queries().items()
    }
