"""Entry point for ``python -m lobbyflow``. This file can also be passed to ``spark-submit``."""

from lobbyflow.cli import main

main()
