"""Entry point for `python -m promptmeter` and `spark-submit`."""

from promptmeter.cli import main

main()
