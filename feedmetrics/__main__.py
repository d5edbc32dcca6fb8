"""``python -m feedmetrics``: see ``feedmetrics.cli``."""

from feedmetrics.cli import run

run()
