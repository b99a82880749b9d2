import pytest

from starsift import cli
from starsift.sources import outputs


def test_cli_runs_pipeline_end_to_end(spark, small_data_dir, output, capsys):
    def run(command: str) -> int:
        return cli.main(command.format(data=small_data_dir, out=output).split())

    assert run("preprocess {out}/labelled {out}/split") == 2
    assert (
        run("ingest {data}/raw_reviews.parquet {out}/labelled --max-samples 500") == 0
    )
    assert run("preprocess {out}/labelled {out}/split --profile full") == 0
    assert run("train {out}/split {out}/training --models tfidf_lr") == 0
    assert run("promote {out}/training/runs {out}/production --threshold 0.99") == 1
    assert outputs.latest(spark, f"{output}/production") is None
    assert run("promote {out}/training/runs {out}/production --threshold 0.1") == 0
    assert run("--save {out}/saved deployed {out}/production") == 0
    assert spark.read.parquet(f"{output}/saved").first().model_name == "tfidf_lr"
    assert run("stream-ingest-reviews {data} --files-per-batch 1") == 0
    stdout = capsys.readouterr().out
    assert "below_threshold" in stdout and "clean_text" in stdout
