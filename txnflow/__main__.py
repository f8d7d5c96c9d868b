"""Entry point for ``python -m txnflow`` and ``spark-submit``."""

from txnflow.cli import main

main()
