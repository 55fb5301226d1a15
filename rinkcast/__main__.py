"""Run ``python -m rinkcast --help`` to list the commands."""

from rinkcast.cli import main

main()
