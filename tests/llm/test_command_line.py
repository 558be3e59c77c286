"""Tests for the corpus CLI, in a subprocess whose workers can import the package only if the application ships it."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import promptmeter
from promptmeter.llm.jobs import default_tokenizer


def test_job_runs_without_package_installed_on_workers(folder, output, tmp_path):
    input_dir = folder(documents=([(1, "Hello world")], "doc_id long, text string"))
    project_root = str(Path(promptmeter.__file__).parents[1])
    script = f"import sys; sys.path.insert(0, {project_root!r}); from promptmeter.llm.__main__ import main; main()"
    args = [
        "document_token_counts",
        input_dir,
        output,
        "--tokenizer",
        default_tokenizer(),
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=300,
    )
    assert pq.read_table(output)["n_tokens"].to_pylist() == [2]
